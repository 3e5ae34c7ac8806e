WITH facts AS (SELECT * FROM hechos_indicadores_pais),
fact_checks(check_name, violations) AS (
    SELECT 'null_key', count(*) FROM facts WHERE id_pais IS NULL
    UNION ALL SELECT 'orphan_fact', count(id_pais) FROM facts ANTI JOIN dim_pais USING (id_pais)
    UNION ALL SELECT 'incomplete_fact', count(*)
              FROM (SELECT * FROM facts EXCEPT SELECT * FROM facts WHERE COLUMNS(* EXCLUDE (id_pais)) IS NOT NULL)
    UNION ALL SELECT 'repeated_fact', (SELECT count(*) FROM facts) - count(*)
              FROM (SELECT DISTINCT * EXCLUDE (id_hecho) FROM facts)
), dimension_checks(check_name, violations) AS (
    SELECT 'unused_dimension', count(*) FROM dim_pais ANTI JOIN facts USING (id_pais)
    UNION ALL SELECT 'incomplete_dimension', count(*) FROM dim_pais WHERE nombre_pais || capital || continente || region IS NULL
    UNION ALL SELECT 'ambiguous_name', count(*)
              FROM dim_pais a SEMI JOIN dim_pais b ON a.nombre_pais = b.nombre_pais AND a.id_pais <> b.id_pais
)
SELECT check_name, (SELECT count(*) FROM facts) AS rows_checked, violations FROM fact_checks
UNION ALL
SELECT check_name, (SELECT count(*) FROM dim_pais), violations FROM dimension_checks
