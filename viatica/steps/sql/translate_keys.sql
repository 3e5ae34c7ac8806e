SELECT doc_id, pais AS spelling, name AS pais FROM {{named_cost_documents}}
UNION ALL
SELECT doc_id, pais, name FROM {{named_big_mac_documents}}
