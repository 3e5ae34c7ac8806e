SELECT row_number() OVER (
           ORDER BY id_pais, poblacion, tasa_envejecimiento, costo_hospedaje_promedio, costo_comida_promedio,
                    costo_transporte_promedio, costo_entretenimiento_promedio, precio_big_mac) AS id_hecho,
       d.*, r.* EXCLUDE (nombre_pais, capital, continente, region)
FROM {{build_dimension}} d JOIN {{loadable_records}} r ON d.nombre_pais = r.nombre_pais
