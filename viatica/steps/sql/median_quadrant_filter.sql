SELECT * EXCLUDE (median_cost, median_big_mac, is_discrepant) FROM {{cost_discrepancy_report}} WHERE is_discrepant
