SELECT child_table, pais, count(*) AS n_rows
FROM (
    SELECT 'csv_poblacion' AS child_table, pais FROM csv_poblacion
    UNION ALL SELECT 'costos_turisticos', name FROM {{named_cost_documents}}
    UNION ALL SELECT 'indice_big_mac', name FROM {{named_big_mac_documents}}
)
WHERE pais IS NOT NULL AND pais NOT IN (SELECT nombre_pais FROM paises)
GROUP BY ALL
