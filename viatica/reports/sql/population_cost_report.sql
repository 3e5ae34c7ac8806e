SELECT id_hecho, nombre_pais, continente, poblacion, precio_big_mac, cost AS costo_turistico_diario,
       CASE WHEN poblacion > 0 THEN log10(poblacion) END AS log10_population, p85 / 100 AS cost_p85,
       poblacion IS NOT NULL AND cost IS NOT NULL AND (poblacion > 100000000 OR cents > p85) AS is_notable
FROM (SELECT *, round(quantile_cont(cents, 0.85) OVER (), 2) AS p85 FROM {{costed_facts}})
