WITH offers AS (
    SELECT relational AS r, document AS d FROM {{merged_sources}} WHERE COLUMNS(* EXCLUDE (relational, document)) IS NOT NULL
), counts(column_name, n_first_choice, n_overridden) AS (
    SELECT 'capital', count(r.capital), count(*) FILTER (r.capital <> d.capital) FROM offers
    UNION ALL SELECT 'continente', count(r.continente), count(*) FILTER (r.continente <> d.continente) FROM offers
    UNION ALL SELECT 'region', count(r.region), count(*) FILTER (r.region <> d.region) FROM offers
    UNION ALL SELECT 'poblacion', count(r.poblacion), count(*) FILTER (r.poblacion <> d.poblacion) FROM offers
    UNION ALL SELECT 'costo_comida_promedio', count(d.comida),
                     count(*) FILTER (d.comida <> r.costo_promedio_comida::DOUBLE) FROM offers
    UNION ALL SELECT 'costo_entretenimiento_promedio', count(d.entretenimiento),
                     count(*) FILTER (d.entretenimiento <> r.costo_promedio_entretenimiento::DOUBLE) FROM offers
)
SELECT column_name, n_first_choice, (SELECT count(*) FROM offers) - n_first_choice AS n_fallback, n_overridden FROM counts
