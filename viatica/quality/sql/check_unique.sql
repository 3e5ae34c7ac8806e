SELECT source_table, pais, count(*) AS occurrences
FROM (
    SELECT 'csv_envejecimiento' AS source_table, nombre_pais AS pais FROM csv_envejecimiento
    UNION ALL SELECT 'csv_poblacion', pais FROM csv_poblacion
    UNION ALL SELECT 'costos_turisticos', pais FROM costos_turisticos
    UNION ALL SELECT 'indice_big_mac', pais FROM indice_big_mac
    UNION ALL SELECT 'dim_pais', nombre_pais FROM dim_pais
)
GROUP BY ALL
HAVING count(pais) > 1
