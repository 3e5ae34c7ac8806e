SELECT doc_id, name AS pais, name IS DISTINCT FROM d.pais AS was_translated, hospedaje, comida, transporte, entretenimiento
FROM {{named_cost_documents}} d
