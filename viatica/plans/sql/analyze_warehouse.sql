SELECT d.* EXCLUDE (median_cost, median_big_mac), is_notable, group_rank,
       id_hecho IN (SELECT id_hecho FROM {{box_outliers}}) AS is_outlier
FROM {{cost_discrepancy_report}} d
JOIN (SELECT id_hecho, is_notable FROM {{population_cost_report}}) USING (id_hecho)
LEFT JOIN {{rank_groups_by_median}} USING (continente)
