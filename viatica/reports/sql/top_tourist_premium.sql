WITH countries AS (
    SELECT continente, nombre_pais, count(*) AS n_facts, sum(cents) / sum(big_mac_cents) AS big_macs_per_day
    FROM {{placed_facts}}
    WHERE nombre_pais IS NOT NULL AND precio_big_mac > 0
    GROUP BY continente, nombre_pais
)
SELECT continente, row_number() OVER (PARTITION BY continente ORDER BY big_macs_per_day DESC, nombre_pais) AS premium_rank,
       nombre_pais, n_facts, big_macs_per_day
FROM countries
QUALIFY premium_rank <= 10
