WITH RECURSIVE links AS (SELECT * FROM alias_paises WHERE nombre_origen <> nombre_destino),
walks(origin, name, visited) AS (
    SELECT nombre_origen, nombre_origen, [nombre_origen] FROM alias_paises
    UNION ALL
    SELECT origin, nombre_destino, list_append(visited, nombre_destino)
    FROM walks JOIN links ON name = nombre_origen
    WHERE NOT list_contains(visited, nombre_destino)
), ends AS (SELECT * FROM walks WHERE name NOT IN (SELECT nombre_origen FROM links))
SELECT nombre_origen, name AS final_name, length(visited) - 1 AS hops, name IS NULL AS in_loop
FROM alias_paises LEFT JOIN ends ON nombre_origen = origin
