WITH RECURSIVE links(a, b) AS (
    SELECT nombre_origen, nombre_destino FROM alias_paises UNION SELECT nombre_destino, nombre_origen FROM alias_paises
), reach(nombre, other) AS (
    SELECT a, a FROM (SELECT a FROM links UNION SELECT nombre_pais FROM paises)
    UNION
    SELECT nombre, b FROM reach JOIN links ON other = a
)
SELECT nombre, min(other) AS cluster_name, count(*) AS n_names, count(nombre_pais) AS n_countries
FROM reach LEFT JOIN paises ON other = nombre_pais
GROUP BY nombre
