WITH lines AS (SELECT * FROM {{first_ageing_lines}})
SELECT 'paises' AS target_table, id_pais, nombre_pais, capital, continente, region FROM lines
UNION ALL BY NAME
SELECT 'indicadores_envejecimiento' AS target_table, id_pais, poblacion, tasa_de_envejecimiento FROM lines
