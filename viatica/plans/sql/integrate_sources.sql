SELECT * FROM {{coalesce_by_priority}} WHERE COLUMNS(*) IS NOT NULL
