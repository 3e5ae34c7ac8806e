SELECT d.doc_id, d.name AS pais, d.observado_en, b.doc_id AS big_mac_doc_id, b.observado_en AS price_observado_en, precio_big_mac
FROM {{named_cost_documents}} d
LEFT JOIN {{named_big_mac_documents}} b ON d.name = b.name AND b.observado_en <= d.observado_en AND precio_big_mac IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d.doc_id ORDER BY b.observado_en DESC, b.insertado_en DESC, b.doc_id DESC) = 1
