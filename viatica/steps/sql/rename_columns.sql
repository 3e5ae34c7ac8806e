SELECT * RENAME (id_registro AS id_registro_costos, poblacion AS poblacion_costos) FROM indicadores_poblacion_costos
