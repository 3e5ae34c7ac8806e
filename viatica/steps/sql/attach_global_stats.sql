SELECT * EXCLUDE (is_discrepant), (SELECT threshold FROM {{global_quantile}}) AS cost_p85 FROM {{cost_discrepancy_report}}
