-- The stored facts that keep the foreign key.
SELECT * FROM hechos_indicadores_pais WHERE id_pais IS NULL OR id_pais IN (SELECT id_pais FROM dim_pais)
