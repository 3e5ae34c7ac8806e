SELECT source_table, column_name, count(num_linea) AS n_rows, count(num_linea) FILTER (cell_text IS NULL) AS n_null,
       count(*) FILTER (cell_text = '') AS n_empty, column_name IN ('id_pais', 'nombre_pais') AS required,
       NOT (required AND n_null > 0) AS passed
FROM {{delivered_cells}}
GROUP BY source_table, column_name
