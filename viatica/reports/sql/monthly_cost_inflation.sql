WITH months AS (
    SELECT continente, date_trunc('month', observado_en)::DATE AS month_start, count(*) AS n_documents,
           median(daily_cost) AS median_cost
    FROM {{priced_documents}}
    WHERE daily_cost IS NOT NULL AND continente IS NOT NULL AND observado_en IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, CASE WHEN earlier.median_cost > 0 THEN m.median_cost / earlier.median_cost END AS yearly_ratio
FROM months m
LEFT JOIN months earlier ON m.continente = earlier.continente AND m.month_start = earlier.month_start + INTERVAL 1 YEAR
