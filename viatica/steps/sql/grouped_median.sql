SELECT continente, count(*) AS n, median(cents) / 100 AS median FROM {{placed_facts}} GROUP BY continente
