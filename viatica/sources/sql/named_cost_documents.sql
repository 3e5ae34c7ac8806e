SELECT d.*, coalesce(nombre_destino, pais) AS name
FROM {{priced_documents}} d LEFT JOIN alias_paises ON pais = nombre_origen
