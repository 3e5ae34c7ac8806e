WITH old_star AS (SELECT * FROM {{warehouse_totals}}),
new_star AS (
    SELECT count(DISTINCT id_pais), count(*) AS fact_rows, count(*), sum(precio_big_mac)::DECIMAL(28, 2)
    FROM {{refresh_warehouse}}
)
SELECT unnest(['before', 'after_stop']) AS moment, * FROM old_star
UNION ALL
SELECT unnest(['after_restart', 'after_rerun']), * FROM new_star WHERE fact_rows > 0
UNION ALL
SELECT unnest(['after_restart', 'after_rerun']), * FROM old_star WHERE (SELECT fact_rows FROM new_star) = 0
