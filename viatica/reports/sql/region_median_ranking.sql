SELECT continente, region, count(*) AS n_facts, count(DISTINCT nombre_pais) AS n_countries, median(cents) / 100 AS median_cost,
       row_number() OVER (ORDER BY median(cents) DESC, continente, region) AS overall_rank,
       row_number() OVER (PARTITION BY continente ORDER BY median(cents) DESC, region) AS rank_in_continent
FROM {{placed_facts}}
WHERE region IS NOT NULL
GROUP BY continente, region
