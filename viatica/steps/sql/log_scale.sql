SELECT id_hecho, poblacion, CASE WHEN poblacion > 0 THEN log10(poblacion) END AS log10_population
FROM hechos_indicadores_pais
