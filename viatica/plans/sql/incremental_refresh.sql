WITH touched AS (
    SELECT name FROM {{named_cost_documents}} WHERE insertado_en >= TIMESTAMP '2024-12-01'
    UNION
    SELECT name FROM {{named_big_mac_documents}} WHERE insertado_en >= TIMESTAMP '2024-12-01'
)
SELECT r.*, if(name IS NULL, 1, 2) AS load_number FROM {{integrate_sources}} r LEFT JOIN touched ON name = nombre_pais
