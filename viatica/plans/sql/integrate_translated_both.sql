WITH relational AS (
    SELECT e.*, coalesce(nombre_destino, e.nombre_pais) AS name, capital, continente, region
    FROM {{left_enrich}} e JOIN paises USING (id_pais) LEFT JOIN alias_paises ON e.nombre_pais = nombre_origen
), records AS (
    SELECT id_pais, name AS nombre_pais, coalesce(r.capital, d.capital) AS capital,
           coalesce(r.continente, d.continente) AS continente, coalesce(r.region, d.region) AS region,
           coalesce(r.poblacion, d.poblacion) AS poblacion, tasa_de_envejecimiento AS tasa_envejecimiento,
           hospedaje AS costo_hospedaje_promedio,
           coalesce(comida, costo_promedio_comida::DOUBLE) AS costo_comida_promedio,
           transporte AS costo_transporte_promedio,
           coalesce(entretenimiento, costo_promedio_entretenimiento::DOUBLE) AS costo_entretenimiento_promedio,
           precio_big_mac
    FROM relational r JOIN {{named_cost_documents}} d USING (name) JOIN {{named_big_mac_documents}} b USING (name)
)
SELECT * FROM records WHERE COLUMNS(*) IS NOT NULL
