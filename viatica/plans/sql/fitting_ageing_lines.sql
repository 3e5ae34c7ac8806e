SELECT num_linea, try_cast(id_pais AS BIGINT) AS id_pais, nombre_pais, capital, continente, region,
       try_cast(poblacion AS DECIMAL(24, 6)) AS poblacion,
       try_cast(tasa_de_envejecimiento AS DECIMAL(5, 2)) AS tasa_de_envejecimiento
FROM csv_envejecimiento
WHERE id_pais IS NOT NULL AND nombre_pais IS NOT NULL
  AND num_linea NOT IN (SELECT num_linea FROM {{check_type_bounds}} WHERE source_table = 'csv_envejecimiento')
