WITH measures AS (
    SELECT COLUMNS(* EXCLUDE (id_hecho, id_pais))::DOUBLE,
           (costo_hospedaje_promedio + costo_comida_promedio + costo_transporte_promedio + costo_entretenimiento_promedio)::DOUBLE
               AS costo_turistico_diario,
           true AS is_fact
    FROM hechos_indicadores_pais
    UNION ALL BY NAME
    SELECT false AS is_fact
)
SELECT measure, count(amount) AS n, count(*) FILTER (is_fact AND amount IS NULL) AS n_null, min(amount) AS lowest,
       quantile_cont(amount, 0.25) AS q1, median(amount) AS median, quantile_cont(amount, 0.75) AS q3,
       quantile_cont(amount, 0.85) AS p85, max(amount) AS highest
FROM measures UNPIVOT INCLUDE NULLS (amount FOR measure IN (COLUMNS(* EXCLUDE (is_fact))))
GROUP BY measure
