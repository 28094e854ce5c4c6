SELECT id, file_name, basename, document_type, extracted_text,
       coalesce(flagged_for_reprocessing, false) AS flagged_for_reprocessing,
       coalesce(orientation_corrected, false) AS orientation_corrected,
       processed_at, doc_key, status, error
FROM doc_store
