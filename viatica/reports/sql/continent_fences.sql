-- In cents.
SELECT continente, quantile_cont(cents, 0.25) AS q1, quantile_cont(cents, 0.75) AS q3,
       q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
FROM {{placed_facts}}
GROUP BY continente
