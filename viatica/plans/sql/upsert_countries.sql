WITH delivered AS (
    SELECT nombre_pais, capital, continente, region
    FROM csv_envejecimiento
    WHERE length(nombre_pais) <= 100 AND coalesce(length(capital), 0) <= 100
      AND coalesce(length(continente), 0) <= 50 AND coalesce(length(region), 0) <= 100
    QUALIFY num_linea = max(num_linea) OVER (PARTITION BY nombre_pais)
)
SELECT id_pais, nombre_pais, coalesce(d.capital, p.capital) AS capital,
       coalesce(d.continente, p.continente) AS continente, coalesce(d.region, p.region) AS region,
       CASE WHEN coalesce(d.capital, p.capital) IS DISTINCT FROM p.capital
              OR coalesce(d.continente, p.continente) IS DISTINCT FROM p.continente
              OR coalesce(d.region, p.region) IS DISTINCT FROM p.region
            THEN 'updated' ELSE 'unchanged' END AS action
FROM paises p LEFT JOIN delivered d USING (nombre_pais)
UNION ALL
SELECT (SELECT coalesce(max(id_pais), 0) FROM paises) + row_number() OVER (ORDER BY nombre_pais), *, 'inserted'
FROM delivered ANTI JOIN paises USING (nombre_pais)
