-- Going through text rounds a price as it was written, not as the nearest double.
WITH rounded AS (
    SELECT nombre_pais, capital, continente, region, poblacion, tasa_envejecimiento,
           try_cast(COLUMNS('^(costo|precio)_.*')::VARCHAR AS DECIMAL(10, 2))
    FROM {{integrate_sources}}
)
SELECT *, concat_ws(',',
           if(length(nombre_pais) > 100, 'nombre_pais', NULL),
           if(length(capital) > 100, 'capital', NULL),
           if(length(continente) > 50, 'continente', NULL),
           if(length(region) > 100, 'region', NULL),
           if(costo_hospedaje_promedio IS NULL, 'costo_hospedaje_promedio', NULL),
           if(costo_comida_promedio IS NULL, 'costo_comida_promedio', NULL),
           if(costo_transporte_promedio IS NULL, 'costo_transporte_promedio', NULL),
           if(costo_entretenimiento_promedio IS NULL, 'costo_entretenimiento_promedio', NULL),
           if(precio_big_mac IS NULL, 'precio_big_mac', NULL)) AS misfits
FROM rounded
