SELECT id, CAST(json_object('id', id, 'filename', CASE WHEN basename IS NULL OR basename = '' THEN regexp_extract(file_name, '[^/\\]*$') ELSE basename END, 'file_path', file_name,
       'basename', basename, 'extracted_text', extracted_text,
       'flagged', coalesce(flagged_for_reprocessing, false),
       'orientation_corrected', coalesce(orientation_corrected, false)) AS VARCHAR) AS json
FROM doc_store
