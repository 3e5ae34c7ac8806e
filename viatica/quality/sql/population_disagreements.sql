WITH figures AS (
    SELECT id_pais, 'ageing' AS source, poblacion::DECIMAL(38, 6) AS figure FROM indicadores_envejecimiento
    UNION ALL SELECT id_pais, 'costs', poblacion FROM indicadores_poblacion_costos
    UNION ALL SELECT id_pais, 'documents', poblacion FROM {{named_cost_documents}} JOIN paises ON name = nombre_pais
)
SELECT id_pais, nombre_pais, count(*) AS n_values, count(DISTINCT source) AS n_sources, min(figure) AS lowest,
       max(figure) AS highest, CASE WHEN highest > 0 THEN (highest - lowest)::DOUBLE / highest::DOUBLE END AS spread
FROM figures JOIN paises USING (id_pais)
WHERE figure IS NOT NULL
GROUP BY id_pais, nombre_pais
HAVING count(DISTINCT figure) > 1
