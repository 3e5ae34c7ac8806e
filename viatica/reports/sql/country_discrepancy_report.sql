WITH countries AS (
    SELECT continente, nombre_pais, count(*) AS n_facts, median(cents) AS cost, median(big_mac_cents) AS price
    FROM {{placed_facts}}
    WHERE nombre_pais IS NOT NULL AND precio_big_mac IS NOT NULL
    GROUP BY continente, nombre_pais
)
SELECT continente, nombre_pais, n_facts, cost / 100 AS country_cost, price / 100 AS country_big_mac,
       median(cost) OVER continent / 100 AS continent_cost, median(price) OVER continent / 100 AS continent_big_mac,
       cost > median(cost) OVER continent AND price < median(price) OVER continent AS is_discrepant
FROM countries
WINDOW continent AS (PARTITION BY continente)
