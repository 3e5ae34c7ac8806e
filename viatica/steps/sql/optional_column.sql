SELECT doc_id, pais, poblacion, capital, continente, region FROM costos_turisticos
UNION ALL BY NAME
SELECT doc_id, pais FROM indice_big_mac
