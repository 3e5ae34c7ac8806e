-- Facts with their dimension row and daily cost. Quantiles are taken of whole cents, which doubles hold exactly.
SELECT *, (cost * 100)::DOUBLE AS cents, (precio_big_mac * 100)::DOUBLE AS big_mac_cents
FROM (
    SELECT *, costo_hospedaje_promedio + costo_comida_promedio + costo_transporte_promedio + costo_entretenimiento_promedio AS cost
    FROM {{star_join}}
)
