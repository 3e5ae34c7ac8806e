SELECT id_hecho, d.*, f.* EXCLUDE (id_hecho, id_pais)
FROM hechos_indicadores_pais f JOIN dim_pais d ON f.id_pais = d.id_pais
