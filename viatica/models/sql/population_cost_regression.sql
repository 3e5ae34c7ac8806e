WITH points AS (
    SELECT continente, log10(poblacion) AS x, cost::DOUBLE AS y FROM {{placed_facts}} WHERE poblacion > 0
)
SELECT continente, count(*) AS n,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM points
GROUP BY continente
