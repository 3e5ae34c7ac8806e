-- One row per cell of both deliveries, and one per column with a null num_linea.
SELECT 'csv_envejecimiento' AS source_table, *
FROM (SELECT * FROM csv_envejecimiento UNION ALL BY NAME SELECT NULL::BIGINT AS num_linea)
UNPIVOT INCLUDE NULLS (cell_text FOR column_name IN (COLUMNS(* EXCLUDE (num_linea))))
UNION ALL
SELECT 'csv_poblacion', *
FROM (SELECT * FROM csv_poblacion UNION ALL BY NAME SELECT NULL::BIGINT AS num_linea)
UNPIVOT INCLUDE NULLS (cell_text FOR column_name IN (COLUMNS(* EXCLUDE (num_linea))))
