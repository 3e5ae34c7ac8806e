SELECT id_hecho, nombre_pais, continente, cost AS costo_turistico_diario, low / 100 AS fence_low, high / 100 AS fence_high,
       if(cents < low, 'low', 'high') AS side
FROM {{placed_facts}} JOIN {{continent_fences}} USING (continente)
WHERE cents NOT BETWEEN low AND high
