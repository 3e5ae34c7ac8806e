WITH ids AS (
    SELECT num_linea, id_pais AS cell,
           CASE WHEN regexp_full_match(id_pais, '-?[0-9]+') THEN try_cast(id_pais AS BIGINT) END AS id
    FROM csv_envejecimiento
)
SELECT num_linea, CASE WHEN cell IS NULL THEN 'null' WHEN id IS NULL THEN 'not_integer' ELSE 'duplicate' END AS violation,
       id AS id_pais, nullif(count(id) OVER (PARTITION BY id), 0) AS occurrences
FROM ids
QUALIFY count(id) OVER (PARTITION BY id) <> 1
