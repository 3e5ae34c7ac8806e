SELECT archivo, count(status) AS n_lines, count(*) FILTER (status <> 'ok') AS n_bad,
       min(num_linea) FILTER (status <> 'ok') AS first_bad_line,
       n_bad = 0 AS accepted, if(n_bad = 0, n_lines, 0) AS rows_loaded
FROM (SELECT DISTINCT archivo FROM lineas_csv) LEFT JOIN {{parsed_cost_lines}} USING (archivo)
GROUP BY archivo
