SELECT 'paises' AS table_name, count(*) AS n_rows FROM paises
UNION ALL SELECT 'indicadores_envejecimiento', count(*) FROM indicadores_envejecimiento
UNION ALL SELECT 'indicadores_poblacion_costos', count(*) FROM indicadores_poblacion_costos
UNION ALL SELECT 'costos_turisticos', count(*) FROM costos_turisticos
UNION ALL SELECT 'indice_big_mac', count(*) FROM indice_big_mac
UNION ALL SELECT 'alias_paises', count(*) FROM alias_paises
UNION ALL SELECT 'dim_pais', count(*) FROM dim_pais
UNION ALL SELECT 'hechos_indicadores_pais', count(*) FROM hechos_indicadores_pais
