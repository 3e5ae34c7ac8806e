SELECT row_number() OVER (
           ORDER BY nombre_pais NULLS FIRST, capital NULLS FIRST, continente NULLS FIRST, region NULLS FIRST, id_pais
       ) AS new_id, *
FROM dim_pais
