WITH claims AS (
    SELECT name AS pais, capital, continente, region, true AS is_document FROM {{named_cost_documents}} WHERE name IS NOT NULL
    UNION ALL
    SELECT nombre_pais, capital, continente, region, false FROM paises
), counted AS (
    SELECT pais, attribute, attribute_value, count(*) FILTER (is_document) AS n_documents, bool_or(NOT is_document) AS in_paises
    FROM claims UNPIVOT (attribute_value FOR attribute IN (capital, continente, region))
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY pais, attribute ORDER BY n_documents DESC, attribute_value) = 1 AS is_majority
FROM counted
QUALIFY count(*) OVER (PARTITION BY pais, attribute) > 1
