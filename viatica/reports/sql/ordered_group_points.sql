SELECT id_hecho, continente, group_rank, row_number() OVER (PARTITION BY continente ORDER BY cost, id_hecho) AS point_rank,
       cost AS costo_turistico_diario, (rank() OVER (PARTITION BY continente ORDER BY cost) - 1) / n AS share_cheaper
FROM {{placed_facts}} JOIN {{rank_groups_by_median}} USING (continente)
