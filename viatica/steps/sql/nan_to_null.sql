SELECT doc_id, precio_big_mac FROM {{named_big_mac_documents}}
