WITH facts AS (SELECT region, cents FROM {{costed_facts}} WHERE cents IS NOT NULL),
fences AS (
    SELECT region, quantile_cont(cents, 0.25) AS q1, quantile_cont(cents, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM facts
    GROUP BY region
)
SELECT region, count(*) AS n, f.q1 / 100 AS q1, median(cents) / 100 AS median, f.q3 / 100 AS q3,
       low / 100 AS fence_low, high / 100 AS fence_high,
       least(f.q1, min(cents) FILTER (cents >= low)) / 100 AS whisker_low,
       greatest(f.q3, max(cents) FILTER (cents <= high)) / 100 AS whisker_high,
       count(*) FILTER (cents NOT BETWEEN low AND high) AS n_outliers
FROM facts JOIN fences f USING (region)
GROUP BY region, f.q1, f.q3, low, high
