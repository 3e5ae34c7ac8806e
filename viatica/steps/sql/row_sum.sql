SELECT id_hecho, COLUMNS('^costo_.*'),
       costo_hospedaje_promedio + costo_comida_promedio + costo_transporte_promedio + costo_entretenimiento_promedio
           AS costo_turistico_diario
FROM hechos_indicadores_pais
