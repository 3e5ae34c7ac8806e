WITH incoming AS (SELECT * EXCLUDE (id_pais) FROM {{build_dimension}})
SELECT d.*, if(i.nombre_pais IS NULL, 'retired', 'kept') AS status
FROM dim_pais d LEFT JOIN incoming i USING (nombre_pais, capital, continente, region)
UNION ALL
SELECT (SELECT coalesce(max(id_pais), 0) FROM dim_pais) + row_number() OVER (ORDER BY nombre_pais, capital, continente, region),
       *, 'new'
FROM incoming ANTI JOIN dim_pais USING (nombre_pais, capital, continente, region)
