-- Cost documents with their four nested prices. Only a JSON number is a price.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(costos_diarios) THEN costos_diarios END AS costs FROM costos_turisticos
), priced AS (
    SELECT *, [
        CASE WHEN json_type(price) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN price::DOUBLE END
        FOR price IN json_extract(costs, [
            '$.hospedaje.precio_promedio_usd', '$.comida.precio_promedio_usd',
            '$.transporte.precio_promedio_usd', '$.entretenimiento.precio_promedio_usd'])
    ] AS prices
    FROM parsed
)
SELECT * EXCLUDE (costos_diarios, costs, prices),
       prices[1] AS hospedaje, prices[2] AS comida, prices[3] AS transporte, prices[4] AS entretenimiento,
       prices[1] + prices[2] + prices[3] + prices[4] AS daily_cost
FROM priced
