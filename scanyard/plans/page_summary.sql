WITH s AS (
    SELECT count(*) AS n FROM (SELECT id, CASE WHEN basename IS NULL OR basename = '' THEN regexp_extract(file_name, '[^/\\]*$') ELSE basename END AS document_name, 'N/A' AS date_received,
           coalesce(strftime(processed_at, '%Y-%m-%d %H:%M:%S'), 'N/A') AS date_processed,
           CASE WHEN orientation_corrected THEN 'Yes' ELSE 'No' END AS orientation_changed,
           CASE WHEN flagged_for_reprocessing THEN 'Yes' ELSE 'No' END AS marked_reprocessing,
           CASE WHEN document_type IS NULL OR document_type = '' THEN 'Unclassified' ELSE document_type END AS document_category,
           'Processed' AS document_status, processed_at FROM doc_store) WHERE contains(lower(replace(coalesce(document_name, ''), 'İ', 'i' || chr(775))), 'fax') OR contains(lower(replace(coalesce(date_received, ''), 'İ', 'i' || chr(775))), 'fax') OR contains(lower(replace(coalesce(date_processed, ''), 'İ', 'i' || chr(775))), 'fax') OR contains(lower(replace(coalesce(orientation_changed, ''), 'İ', 'i' || chr(775))), 'fax') OR contains(lower(replace(coalesce(marked_reprocessing, ''), 'İ', 'i' || chr(775))), 'fax') OR contains(lower(replace(coalesce(document_category, ''), 'İ', 'i' || chr(775))), 'fax') OR contains(lower(replace(coalesce(document_status, ''), 'İ', 'i' || chr(775))), 'fax'))
SELECT n, CAST(ceil(n / 25) AS BIGINT) AS pages, CASE WHEN n = 0 THEN 0 ELSE 26 END AS first_row,
       least(50, n) AS last_row
FROM s
