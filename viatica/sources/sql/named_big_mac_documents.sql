SELECT d.*, coalesce(nombre_destino, pais) AS name,
       CASE WHEN NOT isnan(precio_big_mac_usd) THEN precio_big_mac_usd END AS precio_big_mac
FROM indice_big_mac d LEFT JOIN alias_paises ON pais = nombre_origen
