WITH entries AS (
    SELECT nombre_pais AS pais, 'country' AS source FROM paises
    UNION ALL SELECT nombre_pais, 'ageing' FROM paises JOIN indicadores_envejecimiento USING (id_pais)
    UNION ALL SELECT nombre_pais, 'indicator' FROM paises JOIN indicadores_poblacion_costos USING (id_pais)
    UNION ALL SELECT name, 'cost' FROM {{named_cost_documents}}
    UNION ALL SELECT name, 'price' FROM {{named_big_mac_documents}}
)
SELECT pais, bool_or(source = 'country') AS in_paises, count(*) FILTER (source = 'ageing') AS n_ageing,
       count(*) FILTER (source = 'indicator') AS n_cost_indicators, count(*) FILTER (source = 'cost') AS n_cost_documents,
       count(*) FILTER (source = 'price') AS n_big_mac,
       greatest(n_ageing, 1) * greatest(n_cost_indicators, 1) * greatest(n_cost_documents, 1) * greatest(n_big_mac, 1) AS joined_rows
FROM entries
WHERE pais IS NOT NULL
GROUP BY pais
