SELECT row_number() OVER (ORDER BY nombre_pais, capital, continente, region) AS id_pais, *
FROM (SELECT DISTINCT nombre_pais, capital, continente, region FROM {{loadable_records}})
