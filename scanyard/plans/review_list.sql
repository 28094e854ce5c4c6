SELECT id, CASE WHEN basename IS NULL OR basename = '' THEN regexp_extract(file_name, '[^/\\]*$') ELSE basename END AS filename, file_name AS file_path, basename, extracted_text,
       coalesce(flagged_for_reprocessing, false) AS flagged,
       coalesce(orientation_corrected, false) AS orientation_corrected,
       CASE WHEN coalesce(flagged_for_reprocessing, false) AND coalesce(orientation_corrected, false) THEN 'FLAGGED ROTATED'
            WHEN coalesce(flagged_for_reprocessing, false) THEN 'FLAGGED'
            WHEN coalesce(orientation_corrected, false) THEN 'ROTATED' ELSE '' END AS labels
FROM doc_store
