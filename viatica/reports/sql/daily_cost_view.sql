SELECT nombre_pais, continente, poblacion, precio_big_mac, cost AS costo_turistico_diario FROM {{costed_facts}}
