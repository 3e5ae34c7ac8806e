WITH pairs AS (
    SELECT unnest(['log10_poblacion', 'tasa_envejecimiento', 'precio_big_mac']) AS measure,
           unnest([CASE WHEN poblacion > 0 THEN log10(poblacion) END, tasa_envejecimiento::DOUBLE, precio_big_mac::DOUBLE]) AS x,
           (costo_hospedaje_promedio + costo_comida_promedio + costo_transporte_promedio + costo_entretenimiento_promedio)::DOUBLE AS y
    FROM hechos_indicadores_pais
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY measure ORDER BY x) + (count(*) OVER (PARTITION BY measure, x) - 1) / 2 AS x_rank,
              rank() OVER (PARTITION BY measure ORDER BY y) + (count(*) OVER (PARTITION BY measure, y) - 1) / 2 AS y_rank
    FROM pairs
    WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT measure, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM (SELECT unnest(['log10_poblacion', 'tasa_envejecimiento', 'precio_big_mac']) AS measure) LEFT JOIN ranked USING (measure)
GROUP BY measure
