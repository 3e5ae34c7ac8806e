SELECT nombre_pais, tasa_envejecimiento, costo_hospedaje_promedio, precio_big_mac FROM {{merged_sources}}
