SELECT id_hecho, cost IS NOT NULL AND precio_big_mac IS NOT NULL AS on_discrepancy_chart,
       cost IS NOT NULL AND poblacion IS NOT NULL AS on_population_chart
FROM {{costed_facts}}
