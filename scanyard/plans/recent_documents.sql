SELECT row_number() OVER (ORDER BY processed_at DESC NULLS LAST, id) AS position,
       id, file_name, document_type, processed_at
FROM doc_store
