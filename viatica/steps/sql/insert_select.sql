SELECT * FROM indicadores_envejecimiento
UNION ALL
SELECT (SELECT coalesce(max(id_registro), 0) FROM indicadores_envejecimiento) + row_number() OVER (ORDER BY num_linea),
       p.id_pais, try_cast(poblacion AS DECIMAL(24, 6)), try_cast(tasa_de_envejecimiento AS DECIMAL(5, 2))
FROM csv_envejecimiento JOIN paises p USING (nombre_pais)
WHERE num_linea NOT IN (
    SELECT num_linea FROM {{check_type_bounds}}
    WHERE source_table = 'csv_envejecimiento' AND column_name IN ('nombre_pais', 'poblacion', 'tasa_de_envejecimiento')
)
