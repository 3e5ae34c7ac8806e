-- Exported lines that are JSON objects, with each field that has the expected JSON type.
WITH documents AS (
    SELECT archivo, num_linea, CASE WHEN json_valid(texto) THEN texto END AS document FROM lineas_json
), extracted AS (
    SELECT archivo, num_linea,
           [
               CASE WHEN json_type(field) = 'VARCHAR' THEN field ->> '$' END
               FOR field IN json_extract(document, ['$._id', '$."país"', '$.capital', '$.continente', '$."región"'])
           ] AS texts,
           [
               CASE WHEN json_type(field) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN field::DOUBLE END
               FOR field IN json_extract(document, [
                   '$."población"',
                   '$."costos_diarios_estimados_en_dólares".hospedaje.precio_promedio_usd',
                   '$."costos_diarios_estimados_en_dólares".comida.precio_promedio_usd',
                   '$."costos_diarios_estimados_en_dólares".transporte.precio_promedio_usd',
                   '$."costos_diarios_estimados_en_dólares".entretenimiento.precio_promedio_usd'])
           ] AS numbers
    FROM documents
    WHERE json_type(document) = 'OBJECT'
)
SELECT archivo, num_linea, texts[1] AS doc_id, texts[2] AS pais, texts[3] AS capital, texts[4] AS continente,
       texts[5] AS region, numbers[1] AS poblacion, numbers[2] AS hospedaje, numbers[3] AS comida,
       numbers[4] AS transporte, numbers[5] AS entretenimiento
FROM extracted
