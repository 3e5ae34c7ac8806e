SELECT * FROM {{fitting_ageing_lines}}
