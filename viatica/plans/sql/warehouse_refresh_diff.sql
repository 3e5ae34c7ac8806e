WITH sides AS (
    SELECT 'old' AS side, * FROM {{star_join}} WHERE nombre_pais IS NOT NULL
    UNION ALL
    SELECT 'new', * FROM {{refresh_warehouse}}
), per_name AS (
    SELECT side, nombre_pais, count(*) AS n,
           avg(costo_hospedaje_promedio + costo_comida_promedio + costo_transporte_promedio + costo_entretenimiento_promedio) AS mean_cost,
           list_sort(list(row(
               capital, continente, region, poblacion, tasa_envejecimiento, costo_hospedaje_promedio, costo_comida_promedio,
               costo_transporte_promedio, costo_entretenimiento_promedio, precio_big_mac))) AS contents
    FROM sides
    GROUP BY side, nombre_pais
)
SELECT nombre_pais,
       CASE WHEN o.n IS NULL THEN 'added' WHEN w.n IS NULL THEN 'removed'
            WHEN o.contents IS NOT DISTINCT FROM w.contents THEN 'unchanged' ELSE 'changed' END AS change_type,
       coalesce(o.n, 0) AS old_facts, coalesce(w.n, 0) AS new_facts, o.mean_cost AS old_mean_cost, w.mean_cost AS new_mean_cost
FROM (SELECT * FROM per_name WHERE side = 'old') o FULL JOIN (SELECT * FROM per_name WHERE side = 'new') w USING (nombre_pais)
