SELECT row_number() OVER (
           ORDER BY id_pais NULLS FIRST, poblacion NULLS FIRST, tasa_envejecimiento NULLS FIRST,
                    costo_hospedaje_promedio NULLS FIRST, costo_comida_promedio NULLS FIRST,
                    costo_transporte_promedio NULLS FIRST, costo_entretenimiento_promedio NULLS FIRST,
                    precio_big_mac NULLS FIRST, id_hecho
       ) AS new_id, id_hecho, id_pais
FROM hechos_indicadores_pais
