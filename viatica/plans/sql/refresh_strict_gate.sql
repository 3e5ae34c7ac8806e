WITH records AS (SELECT * FROM {{conform_types}}),
checked AS (
    SELECT unnest([
        'nombre_pais', 'capital', 'continente', 'region', 'costo_hospedaje_promedio', 'costo_comida_promedio',
        'costo_transporte_promedio', 'costo_entretenimiento_promedio', 'precio_big_mac']) AS column_name
), counted AS (
    SELECT column_name, (SELECT count(*) FROM records) AS rows_checked,
           (SELECT count(*) FROM records WHERE list_contains(string_split(misfits, ','), column_name)) AS violations,
           (SELECT coalesce(bool_and(misfits = ''), false) FROM records) AS published
    FROM checked
)
SELECT *, if(published, (SELECT count(*) FROM {{refresh_warehouse}}), (SELECT count(*) FROM hechos_indicadores_pais)) AS facts_after
FROM counted
