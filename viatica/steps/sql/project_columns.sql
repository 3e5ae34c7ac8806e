SELECT pais AS nombre_pais, precio_big_mac_usd FROM indice_big_mac
