SELECT * EXCLUDE (log10_population, cost_p85, is_notable) FROM {{population_cost_report}} WHERE is_notable
