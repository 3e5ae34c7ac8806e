WITH survivors AS (
    SELECT id_pais, nombre_pais, if(nombre_pais IS NULL, id_pais, min(id_pais) OVER (PARTITION BY nombre_pais)) AS survivor
    FROM dim_pais
)
SELECT min(id_hecho) AS id_hecho, survivor AS id_pais, nombre_pais, f.* EXCLUDE (id_hecho, id_pais), count(*) AS n_merged
FROM hechos_indicadores_pais f JOIN survivors s ON f.id_pais = s.id_pais
GROUP BY ALL
