SELECT (length(poblacion::VARCHAR) - 1)::INTEGER AS population_decade, floor(cents / 1000)::BIGINT * 10 AS cost_from,
       count(*) AS n_facts, count(DISTINCT nombre_pais) AS n_countries, avg(precio_big_mac) AS mean_big_mac
FROM {{costed_facts}}
WHERE cost IS NOT NULL AND poblacion > 0
GROUP BY ALL
