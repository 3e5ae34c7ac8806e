WITH observations AS (
    SELECT name, capital, continente, region, observado_en, doc_id FROM {{named_cost_documents}}
), changes AS (
    SELECT *, [capital, continente, region] IS DISTINCT FROM
              lag([capital, continente, region]) OVER (PARTITION BY name ORDER BY observado_en, doc_id) AS is_change
    FROM observations
    WHERE COLUMNS(*) IS NOT NULL
), versions AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY name ORDER BY observado_en, doc_id) AS version FROM changes
)
SELECT name AS nombre_pais, version, capital, continente, region, min(observado_en) AS valid_from,
       lead(min(observado_en)) OVER (PARTITION BY name ORDER BY version) AS valid_to, count(*) AS n_documents
FROM versions
GROUP BY name, version, capital, continente, region
