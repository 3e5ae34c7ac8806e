SELECT id_pais, r.* EXCLUDE (capital, continente, region) FROM {{loadable_records}} r JOIN dim_pais USING (nombre_pais)
