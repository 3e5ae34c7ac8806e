SELECT DISTINCT nombre_pais, capital, continente, region FROM {{integrate_sources}}
