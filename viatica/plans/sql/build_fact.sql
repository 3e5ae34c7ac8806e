SELECT * EXCLUDE (nombre_pais, capital, continente, region) FROM {{refresh_warehouse}}
