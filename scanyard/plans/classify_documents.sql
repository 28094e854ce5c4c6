SELECT id, CASE WHEN contains(lower(replace(coalesce(extracted_text, ''), 'İ', 'i' || chr(775))), 'invoice') THEN 'Invoice' WHEN contains(lower(replace(coalesce(extracted_text, ''), 'İ', 'i' || chr(775))), 'receipt') THEN 'Receipt' WHEN contains(lower(replace(coalesce(extracted_text, ''), 'İ', 'i' || chr(775))), 'report') THEN 'Report' ELSE 'Unknown' END AS document_type FROM doc_store
