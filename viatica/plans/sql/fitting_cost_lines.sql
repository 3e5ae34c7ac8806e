SELECT num_linea, pais, try_cast(poblacion AS BIGINT) AS poblacion, try_cast(COLUMNS('^costo_.*') AS DECIMAL(10, 2))
FROM csv_poblacion
WHERE num_linea NOT IN (SELECT num_linea FROM {{check_type_bounds}} WHERE source_table = 'csv_poblacion')
