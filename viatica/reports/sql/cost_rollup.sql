SELECT CASE grouping(continente, region) WHEN 0 THEN 'region' WHEN 1 THEN 'continent' ELSE 'world' END AS grain,
       continente, region, count(*) AS n_facts, count(DISTINCT nombre_pais) AS n_countries,
       avg(costo_hospedaje_promedio) AS mean_hospedaje, avg(costo_comida_promedio) AS mean_comida,
       avg(costo_transporte_promedio) AS mean_transporte, avg(costo_entretenimiento_promedio) AS mean_entretenimiento,
       avg(cost) AS mean_cost,
       sum(cost::DOUBLE * poblacion) FILTER (poblacion > 0) / sum(poblacion) FILTER (poblacion > 0) AS weighted_cost
FROM {{costed_facts}}
WHERE cost IS NOT NULL
GROUP BY ROLLUP (continente, region)
HAVING count(*) > 0
