WITH f AS (
    SELECT sha256(path || chr(0) || CAST(epoch_us(modification_time) AS VARCHAR) || chr(0) || CAST(length AS VARCHAR)) AS doc_key, regexp_extract(path, '[^/]*$') AS basename FROM inbox_files WHERE starts_with(path, '/srv/fax/inbox/') AND strpos(substr(path, 16), '/') = 0
      AND (ends_with(lower(path), '.pdf') OR ends_with(lower(path), '.tif') OR ends_with(lower(path), '.tiff'))),
  docs AS (
    SELECT doc_key, count(*) AS page_count, count(error) AS failed_pages,
           string_agg(coalesce(text, ''), '' ORDER BY page_idx) AS body,
           bool_or(coalesce(CASE WHEN regexp_full_match(trim(string_split(list_filter(string_split(osd, chr(10)), lambda x: contains(x, 'Rotate:'))[1], ':')[2], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+') THEN TRY_CAST(trim(string_split(list_filter(string_split(osd, chr(10)), lambda x: contains(x, 'Rotate:'))[1], ':')[2], ' ' || chr(9) || chr(13)) AS INTEGER) END, 0) <> 0) AS turned
    FROM (SELECT DISTINCT * FROM page_text) GROUP BY doc_key),
  errs AS (SELECT doc_key, arg_min(error, page_idx) AS first_error FROM page_text WHERE error IS NOT NULL GROUP BY doc_key),
  j AS (
    SELECT f.doc_key, f.basename, docs.page_count IS NOT NULL AND docs.failed_pages = 0 AS ok,
           docs.page_count IS NOT NULL AS has_pages, docs.body, docs.turned, errs.first_error
    FROM f LEFT JOIN docs USING (doc_key) LEFT JOIN errs USING (doc_key))
SELECT doc_key, 'C:\PDF-Processing\PDF_final\' || basename AS file_name, basename,
       CASE WHEN contains(lower(replace(coalesce(CASE WHEN ok THEN body ELSE '' END, ''), 'İ', 'i' || chr(775))), 'invoice') THEN 'Invoice' WHEN contains(lower(replace(coalesce(CASE WHEN ok THEN body ELSE '' END, ''), 'İ', 'i' || chr(775))), 'receipt') THEN 'Receipt' WHEN contains(lower(replace(coalesce(CASE WHEN ok THEN body ELSE '' END, ''), 'İ', 'i' || chr(775))), 'report') THEN 'Report' ELSE 'Unknown' END AS document_type,
       CASE WHEN ok THEN body ELSE '' END AS extracted_text,
       ok AND turned AS orientation_corrected,
       CASE WHEN ok THEN 'ok' ELSE 'failed' END AS status,
       CASE WHEN ok THEN NULL WHEN NOT has_pages THEN 'no pages decoded' ELSE coalesce(first_error, 'page failed') END AS error
FROM j
