SELECT num_linea, id_pais, c.* EXCLUDE (num_linea, pais) FROM {{fitting_cost_lines}} c JOIN paises ON pais = nombre_pais
