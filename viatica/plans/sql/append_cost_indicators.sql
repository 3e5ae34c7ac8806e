SELECT *, false AS is_new FROM indicadores_poblacion_costos
UNION ALL
SELECT (SELECT coalesce(max(id_registro), 0) FROM indicadores_poblacion_costos) + row_number() OVER (ORDER BY num_linea),
       * EXCLUDE (num_linea), true
FROM {{natural_key_resolve}}
