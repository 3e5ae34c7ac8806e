SELECT name AS pais, id_pais, d.doc_id AS cost_doc_id, b.doc_id AS big_mac_doc_id,
       coalesce(p.capital, d.capital) AS capital, coalesce(p.continente, d.continente) AS continente,
       coalesce(p.region, d.region) AS region, precio_big_mac
FROM (SELECT *, nombre_pais AS name FROM paises) p
FULL JOIN {{named_cost_documents}} d USING (name)
FULL JOIN {{named_big_mac_documents}} b USING (name)
