WITH documents AS (SELECT pais FROM costos_turisticos UNION ALL SELECT pais FROM indice_big_mac)
SELECT nombre_origen, nombre_destino, count(*) OVER (PARTITION BY nombre_destino) AS n_same_target,
       nombre_destino NOT IN (SELECT nombre_pais FROM paises) AS target_unknown,
       nombre_origen IN (SELECT nombre_pais FROM paises) AND nombre_origen <> nombre_destino AS hides_country,
       nombre_destino IN (SELECT nombre_origen FROM alias_paises WHERE nombre_origen <> nombre_destino) AS is_chained,
       (SELECT count(*) FROM documents WHERE pais = nombre_origen) AS n_documents
FROM alias_paises
