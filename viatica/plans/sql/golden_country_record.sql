WITH relational AS (
    SELECT e.*, e.nombre_pais AS name, capital, continente, region
    FROM {{left_enrich}} e JOIN paises USING (id_pais)
    QUALIFY row_number() OVER (PARTITION BY id_pais ORDER BY id_registro_env DESC, id_registro_costos DESC) = 1
), costs AS (
    SELECT * FROM {{named_cost_documents}}
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY observado_en DESC NULLS LAST, insertado_en DESC, doc_id DESC) = 1
), prices AS (
    SELECT * FROM {{named_big_mac_documents}}
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY observado_en DESC NULLS LAST, insertado_en DESC, doc_id DESC) = 1
), records AS (
    SELECT id_pais, nombre_pais, coalesce(r.capital, d.capital) AS capital,
           coalesce(r.continente, d.continente) AS continente, coalesce(r.region, d.region) AS region,
           coalesce(r.poblacion, d.poblacion) AS poblacion, tasa_de_envejecimiento AS tasa_envejecimiento,
           hospedaje AS costo_hospedaje_promedio,
           coalesce(comida, costo_promedio_comida::DOUBLE) AS costo_comida_promedio,
           transporte AS costo_transporte_promedio,
           coalesce(entretenimiento, costo_promedio_entretenimiento::DOUBLE) AS costo_entretenimiento_promedio,
           precio_big_mac
    FROM relational r LEFT JOIN costs d USING (name) LEFT JOIN prices b USING (name)
)
SELECT *, id_pais IN (SELECT id_pais FROM records WHERE COLUMNS(*) IS NOT NULL) AS is_complete FROM records
