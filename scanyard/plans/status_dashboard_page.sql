WITH cur AS (
    SELECT s.id, arg_max(coalesce(e.flag, false), e.seq) AS ev_flag, count(e.seq) AS n_ev
    FROM doc_store s LEFT JOIN flag_events e ON e.basename = s.basename AND s.id <= e.store_max_id
    GROUP BY s.id),
  flagged AS (
    SELECT s.*, CASE WHEN cur.n_ev > 0 THEN cur.ev_flag ELSE coalesce(s.flagged_for_reprocessing, false) END AS flagged
    FROM doc_store s JOIN cur USING (id)),
  s AS (
    SELECT row_number() OVER (ORDER BY document_category COLLATE en, processed_at DESC NULLS LAST, id) AS position,
           id, document_name, date_received, date_processed, orientation_changed, marked_reprocessing, document_category, document_status
    FROM (SELECT id, CASE WHEN basename IS NULL OR basename = '' THEN regexp_extract(file_name, '[^/\\]*$') ELSE basename END AS document_name, 'N/A' AS date_received,
           coalesce(strftime(processed_at, '%Y-%m-%d %H:%M:%S'), 'N/A') AS date_processed,
           CASE WHEN orientation_corrected THEN 'Yes' ELSE 'No' END AS orientation_changed,
           CASE WHEN flagged THEN 'Yes' ELSE 'No' END AS marked_reprocessing,
           CASE WHEN document_type IS NULL OR document_type = '' THEN 'Unclassified' ELSE document_type END AS document_category,
           'Processed' AS document_status, processed_at FROM flagged)
    WHERE contains(lower(replace(coalesce(document_name, ''), 'İ', 'i' || chr(775))), 'yes') OR contains(lower(replace(coalesce(date_received, ''), 'İ', 'i' || chr(775))), 'yes') OR contains(lower(replace(coalesce(date_processed, ''), 'İ', 'i' || chr(775))), 'yes') OR contains(lower(replace(coalesce(orientation_changed, ''), 'İ', 'i' || chr(775))), 'yes') OR contains(lower(replace(coalesce(marked_reprocessing, ''), 'İ', 'i' || chr(775))), 'yes') OR contains(lower(replace(coalesce(document_category, ''), 'İ', 'i' || chr(775))), 'yes') OR contains(lower(replace(coalesce(document_status, ''), 'İ', 'i' || chr(775))), 'yes'))
SELECT * FROM s WHERE position BETWEEN 1 AND 25
