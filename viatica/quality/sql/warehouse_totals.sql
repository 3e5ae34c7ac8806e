SELECT (SELECT count(*) FROM dim_pais) AS dimension_rows, (SELECT count(*) FROM hechos_indicadores_pais) AS fact_rows,
       count(*) AS joined_rows, coalesce(sum(precio_big_mac), 0)::DECIMAL(28, 2) AS big_mac_total
FROM {{star_join}}
