WITH earlier AS (
    SELECT id_hecho, id_pais, nombre_pais, capital, continente, region, f.* EXCLUDE (id_hecho, id_pais)
    FROM {{facts_with_parents}} f LEFT JOIN dim_pais USING (id_pais)
), refreshed AS MATERIALIZED (SELECT * FROM {{refresh_warehouse}})
SELECT 'archive' AS stored_in, 1 AS load_number, * FROM earlier
UNION ALL SELECT 'archive', 2, * FROM refreshed
-- A refresh that keeps no row is refused, and leaves the earlier star.
UNION ALL SELECT 'archive', 2, * FROM earlier WHERE NOT EXISTS (FROM refreshed)
UNION ALL SELECT 'live', 1, * FROM earlier
