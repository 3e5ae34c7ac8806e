SELECT nullif(continente, '') AS continente, count(*) AS n_facts, count(DISTINCT nombre_pais) AS n_countries,
       sum(cost)::DECIMAL(28, 2) AS total_cost
FROM {{costed_facts}}
GROUP BY 1
