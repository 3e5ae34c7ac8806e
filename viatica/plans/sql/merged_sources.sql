-- All three sources merged by name with nothing dropped: the record's columns, then what was offered for them.
WITH relational AS (
    SELECT e.*, e.nombre_pais AS name, capital, continente, region FROM {{left_enrich}} e JOIN paises USING (id_pais)
)
SELECT name AS nombre_pais, coalesce(r.capital, d.capital) AS capital,
       coalesce(r.continente, d.continente) AS continente, coalesce(r.region, d.region) AS region,
       coalesce(r.poblacion, d.poblacion) AS poblacion, tasa_de_envejecimiento AS tasa_envejecimiento,
       hospedaje AS costo_hospedaje_promedio,
       coalesce(comida, costo_promedio_comida::DOUBLE) AS costo_comida_promedio,
       transporte AS costo_transporte_promedio,
       coalesce(entretenimiento, costo_promedio_entretenimiento::DOUBLE) AS costo_entretenimiento_promedio,
       precio_big_mac, r AS relational, d AS document
FROM relational r
FULL JOIN {{named_cost_documents}} d USING (name)
FULL JOIN {{named_big_mac_documents}} b USING (name)
