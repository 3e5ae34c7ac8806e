SELECT doc_id, pais, observado_en, insertado_en, count(*) OVER copies AS n_copies
FROM costos_turisticos
WINDOW copies AS (PARTITION BY pais, poblacion, capital, continente, region, costos_diarios, observado_en)
QUALIFY row_number() OVER (copies ORDER BY insertado_en, doc_id) = 1
