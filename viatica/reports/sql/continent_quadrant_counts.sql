WITH sides AS (
    SELECT continente,
           ['below', 'at', 'above'][sign(cents - median(cents) OVER ()) + 2] AS cost_side,
           ['below', 'at', 'above'][sign(big_mac_cents - median(big_mac_cents) OVER ()) + 2] AS big_mac_side
    FROM {{costed_facts}}
)
SELECT continente, cost_side, big_mac_side, count(*) AS n_facts,
       count(*) / sum(count(*)) OVER (PARTITION BY continente) AS share
FROM sides
WHERE COLUMNS(*) IS NOT NULL
GROUP BY continente, cost_side, big_mac_side
