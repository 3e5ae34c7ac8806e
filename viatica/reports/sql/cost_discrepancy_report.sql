SELECT id_hecho, nombre_pais, continente, poblacion, precio_big_mac, cost AS costo_turistico_diario,
       median(cents) OVER () / 100 AS median_cost, median(big_mac_cents) OVER () / 100 AS median_big_mac,
       coalesce(cents > median(cents) OVER () AND big_mac_cents < median(big_mac_cents) OVER (), false) AS is_discrepant
FROM {{costed_facts}}
