WITH status AS (
    SELECT id, CASE WHEN basename IS NULL OR basename = '' THEN regexp_extract(file_name, '[^/\\]*$') ELSE basename END AS document_name,
           coalesce(strftime(processed_at, '%Y-%m-%d %H:%M:%S'), 'N/A') AS date_processed,
           CASE WHEN orientation_corrected THEN 'Yes' ELSE 'No' END AS orientation_changed,
           CASE WHEN flagged_for_reprocessing THEN 'Yes' ELSE 'No' END AS marked_reprocessing,
           CASE WHEN document_type IS NULL OR document_type = '' THEN 'Unclassified' ELSE document_type END AS document_category
    FROM doc_store),
  strings AS (
    SELECT id, document_name, lower(replace(unnest([document_name, 'N/A', date_processed, orientation_changed,
           marked_reprocessing, document_category, 'Processed']), 'İ', 'i' || chr(775))) AS string FROM status),
  terms AS (SELECT DISTINCT basename AS term FROM flag_events)
SELECT DISTINCT term, id, document_name
FROM terms JOIN strings ON contains(string, lower(replace(term, 'İ', 'i' || chr(775))))
