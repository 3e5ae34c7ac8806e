SELECT *, row_number() OVER (ORDER BY median DESC, continente) AS group_rank FROM {{grouped_median}}
