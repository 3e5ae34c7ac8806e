SELECT concat_ws(',', *COLUMNS(* EXCLUDE (name))) AS missing_columns, count(*) AS n_rows, count(DISTINCT name) AS n_names
FROM (SELECT CASE WHEN COLUMNS(*) IS NULL THEN alias(COLUMNS(*)) END, nombre_pais AS name FROM {{coalesce_by_priority}})
GROUP BY 1
