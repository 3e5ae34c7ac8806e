SELECT continente, row_number() OVER (ORDER BY median(cents) DESC, continente) AS group_rank, count(*) AS n,
       f.q1 / 100 AS q1, median(cents) / 100 AS median, f.q3 / 100 AS q3,
       least(f.q1, min(cents) FILTER (cents >= low)) / 100 AS whisker_low,
       greatest(f.q3, max(cents) FILTER (cents <= high)) / 100 AS whisker_high,
       count(*) FILTER (cents NOT BETWEEN low AND high) AS n_outliers
FROM {{placed_facts}} JOIN {{continent_fences}} f USING (continente)
GROUP BY continente, f.q1, f.q3
