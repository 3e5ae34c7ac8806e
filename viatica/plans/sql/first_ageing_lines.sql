-- The ageing lines that become countries.
SELECT * FROM {{fitting_ageing_lines}}
QUALIFY num_linea = min(num_linea) OVER (PARTITION BY id_pais)
    AND num_linea = min(num_linea) OVER (PARTITION BY nombre_pais)
