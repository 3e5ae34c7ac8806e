SELECT (SELECT coalesce(max(id_registro), 0) FROM indicadores_poblacion_costos) + row_number() OVER (ORDER BY num_linea)
           AS id_registro,
       num_linea, id_pais
FROM {{natural_key_resolve}}
