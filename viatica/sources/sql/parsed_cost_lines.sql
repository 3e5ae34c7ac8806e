-- Raw cost CSV lines after each file's header, typed by position.
WITH split AS (
    SELECT archivo, num_linea,
           regexp_full_match(texto, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){7}') AS well_formed,
           [
               CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE nullif(raw, '') END
               FOR raw IN regexp_extract_all(texto || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] AS cells
    FROM lineas_csv
    WHERE num_linea <> 1
), judged AS (
    SELECT archivo, num_linea, cells,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN length(cells[2]) > 50 OR length(cells[3]) > 100 THEN 'bad_value'
                WHEN cells[4] IS NOT NULL
                     AND (NOT regexp_full_match(cells[4], '-?[0-9]+') OR try_cast(cells[4] AS BIGINT) IS NULL)
                THEN 'bad_value'
                WHEN list_bool_or([
                    NOT regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?') OR try_cast(cell AS DECIMAL(10, 2)) IS NULL
                    FOR cell IN cells[5:8] IF cell IS NOT NULL
                ]) THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM split
)
SELECT archivo, num_linea, status, good[1] AS mongo_id, good[2] AS continente, good[3] AS pais,
       good[4]::BIGINT AS poblacion,
       good[5]::DECIMAL(10, 2) AS costo_bajo_hospedaje, good[6]::DECIMAL(10, 2) AS costo_promedio_comida,
       good[7]::DECIMAL(10, 2) AS costo_bajo_transporte, good[8]::DECIMAL(10, 2) AS costo_promedio_entretenimiento
FROM (SELECT *, CASE WHEN status = 'ok' THEN cells END AS good FROM judged)
