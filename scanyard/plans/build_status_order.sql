WITH status AS (
    SELECT id, CASE WHEN basename IS NULL OR basename = '' THEN regexp_extract(file_name, '[^/\\]*$') ELSE basename END AS document_name, 'N/A' AS date_received,
           coalesce(strftime(processed_at, '%Y-%m-%d %H:%M:%S'), 'N/A') AS date_processed,
           CASE WHEN orientation_corrected THEN 'Yes' ELSE 'No' END AS orientation_changed,
           CASE WHEN flagged_for_reprocessing THEN 'Yes' ELSE 'No' END AS marked_reprocessing,
           CASE WHEN document_type IS NULL OR document_type = '' THEN 'Unclassified' ELSE document_type END AS document_category,
           'Processed' AS document_status, processed_at FROM doc_store)
SELECT 'document_name' AS sort_column, 'asc' AS direction, row_number() OVER (ORDER BY document_name COLLATE en ASC, processed_at DESC NULLS LAST, id) AS position, id FROM status
UNION ALL SELECT 'document_name' AS sort_column, 'desc' AS direction, row_number() OVER (ORDER BY document_name COLLATE en DESC, processed_at DESC NULLS LAST, id) AS position, id FROM status
UNION ALL SELECT 'date_received' AS sort_column, 'asc' AS direction, row_number() OVER (ORDER BY date_received COLLATE en ASC, processed_at DESC NULLS LAST, id) AS position, id FROM status
UNION ALL SELECT 'date_received' AS sort_column, 'desc' AS direction, row_number() OVER (ORDER BY date_received COLLATE en DESC, processed_at DESC NULLS LAST, id) AS position, id FROM status
UNION ALL SELECT 'date_processed' AS sort_column, 'asc' AS direction, row_number() OVER (ORDER BY date_processed COLLATE en ASC, processed_at DESC NULLS LAST, id) AS position, id FROM status
UNION ALL SELECT 'date_processed' AS sort_column, 'desc' AS direction, row_number() OVER (ORDER BY date_processed COLLATE en DESC, processed_at DESC NULLS LAST, id) AS position, id FROM status
UNION ALL SELECT 'orientation_changed' AS sort_column, 'asc' AS direction, row_number() OVER (ORDER BY orientation_changed COLLATE en ASC, processed_at DESC NULLS LAST, id) AS position, id FROM status
UNION ALL SELECT 'orientation_changed' AS sort_column, 'desc' AS direction, row_number() OVER (ORDER BY orientation_changed COLLATE en DESC, processed_at DESC NULLS LAST, id) AS position, id FROM status
UNION ALL SELECT 'marked_reprocessing' AS sort_column, 'asc' AS direction, row_number() OVER (ORDER BY marked_reprocessing COLLATE en ASC, processed_at DESC NULLS LAST, id) AS position, id FROM status
UNION ALL SELECT 'marked_reprocessing' AS sort_column, 'desc' AS direction, row_number() OVER (ORDER BY marked_reprocessing COLLATE en DESC, processed_at DESC NULLS LAST, id) AS position, id FROM status
UNION ALL SELECT 'document_category' AS sort_column, 'asc' AS direction, row_number() OVER (ORDER BY document_category COLLATE en ASC, processed_at DESC NULLS LAST, id) AS position, id FROM status
UNION ALL SELECT 'document_category' AS sort_column, 'desc' AS direction, row_number() OVER (ORDER BY document_category COLLATE en DESC, processed_at DESC NULLS LAST, id) AS position, id FROM status
UNION ALL SELECT 'document_status' AS sort_column, 'asc' AS direction, row_number() OVER (ORDER BY document_status COLLATE en ASC, processed_at DESC NULLS LAST, id) AS position, id FROM status
UNION ALL SELECT 'document_status' AS sort_column, 'desc' AS direction, row_number() OVER (ORDER BY document_status COLLATE en DESC, processed_at DESC NULLS LAST, id) AS position, id FROM status
