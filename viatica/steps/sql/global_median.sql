SELECT measure, count(*) AS n, median(amount) / 100 AS median
FROM (SELECT cents AS costo_turistico_diario, big_mac_cents AS precio_big_mac FROM {{costed_facts}})
UNPIVOT (amount FOR measure IN (costo_turistico_diario, precio_big_mac))
GROUP BY measure
