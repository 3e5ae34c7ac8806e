WITH joined AS (
    SELECT id_pais, nombre_pais, a.id_registro AS id_registro_env, c.id_registro AS id_registro_costos,
           a.poblacion AS poblacion_env, c.poblacion AS poblacion_costos,
           coalesce((a.poblacion + c.poblacion) * 0.5, a.poblacion, c.poblacion) AS poblacion,
           tasa_de_envejecimiento, costo_promedio_comida, costo_promedio_entretenimiento
    FROM paises
    LEFT JOIN indicadores_envejecimiento a USING (id_pais)
    LEFT JOIN indicadores_poblacion_costos c USING (id_pais)
)
SELECT * REPLACE (if(abs(poblacion) % 1 = 0.5, 2 * round(poblacion * 0.5), round(poblacion))::BIGINT AS poblacion)
FROM joined
