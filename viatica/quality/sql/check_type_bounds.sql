SELECT source_table, num_linea, column_name, cell_text,
       CASE WHEN column_name = 'mongo_id' THEN NULL
            WHEN column_name = 'continente' THEN if(length(cell_text) > 50, 'too_long', NULL)
            WHEN column_name IN ('nombre_pais', 'pais', 'capital', 'region') THEN if(length(cell_text) > 100, 'too_long', NULL)
            WHEN column_name = 'id_pais' OR (source_table = 'csv_poblacion' AND column_name = 'poblacion')
            THEN CASE WHEN NOT regexp_full_match(cell_text, '-?[0-9]+') THEN 'not_a_number'
                      WHEN try_cast(cell_text AS BIGINT) IS NULL THEN 'overflow' END
            WHEN NOT regexp_full_match(cell_text, '-?[0-9]+(\.[0-9]+)?') THEN 'not_a_number'
            WHEN column_name = 'poblacion' THEN if(try_cast(cell_text AS DECIMAL(24, 6)) IS NULL, 'overflow', NULL)
            WHEN column_name = 'tasa_de_envejecimiento' THEN if(try_cast(cell_text AS DECIMAL(5, 2)) IS NULL, 'overflow', NULL)
            WHEN try_cast(cell_text AS DECIMAL(10, 2)) IS NULL THEN 'overflow' END AS violation
FROM {{delivered_cells}}
WHERE cell_text IS NOT NULL AND violation IS NOT NULL
