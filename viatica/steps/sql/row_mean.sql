SELECT id_pais, poblacion_env, poblacion_costos,
       coalesce((poblacion_env + poblacion_costos) * 0.5, poblacion_env, poblacion_costos)::DECIMAL(27, 7) AS mean_population
FROM {{left_enrich}}
