SELECT 1 AS load_number, * FROM {{facts_with_parents}}
