WITH s AS (
    SELECT row_number() OVER (ORDER BY date_processed COLLATE en DESC, processed_at DESC NULLS LAST, id) AS position,
           id, document_name, date_received, date_processed, orientation_changed, marked_reprocessing, document_category, document_status
    FROM (SELECT id, CASE WHEN basename IS NULL OR basename = '' THEN regexp_extract(file_name, '[^/\\]*$') ELSE basename END AS document_name, 'N/A' AS date_received,
           coalesce(strftime(processed_at, '%Y-%m-%d %H:%M:%S'), 'N/A') AS date_processed,
           CASE WHEN orientation_corrected THEN 'Yes' ELSE 'No' END AS orientation_changed,
           CASE WHEN flagged_for_reprocessing THEN 'Yes' ELSE 'No' END AS marked_reprocessing,
           CASE WHEN document_type IS NULL OR document_type = '' THEN 'Unclassified' ELSE document_type END AS document_category,
           'Processed' AS document_status, processed_at FROM doc_store))
SELECT * FROM s WHERE position BETWEEN 51 AND 75
