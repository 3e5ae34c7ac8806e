SELECT doc_id, hospedaje, comida, transporte, entretenimiento FROM {{priced_documents}}
