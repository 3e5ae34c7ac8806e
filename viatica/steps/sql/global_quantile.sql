SELECT 'costo_turistico_diario' AS measure, count(cents) AS n, quantile_cont(cents, 0.85) / 100 AS threshold
FROM {{costed_facts}}
HAVING count(cents) > 0
