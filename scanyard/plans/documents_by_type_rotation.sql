WITH docs AS (
    SELECT doc_key, count(*) AS page_count, count(error) AS failed_pages,
           string_agg(coalesce(text, ''), '' ORDER BY page_idx) AS body,
           bool_or(coalesce(CASE WHEN regexp_full_match(trim(string_split(list_filter(string_split(osd, chr(10)), lambda x: contains(x, 'Rotate:'))[1], ':')[2], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+') THEN TRY_CAST(trim(string_split(list_filter(string_split(osd, chr(10)), lambda x: contains(x, 'Rotate:'))[1], ':')[2], ' ' || chr(9) || chr(13)) AS INTEGER) END, 0) <> 0) AS turned
    FROM (SELECT DISTINCT * FROM page_text) GROUP BY doc_key),
  typed AS (
    SELECT CASE WHEN contains(lower(replace(coalesce(CASE WHEN failed_pages = 0 THEN body ELSE '' END, ''), 'İ', 'i' || chr(775))), 'invoice') THEN 'Invoice' WHEN contains(lower(replace(coalesce(CASE WHEN failed_pages = 0 THEN body ELSE '' END, ''), 'İ', 'i' || chr(775))), 'receipt') THEN 'Receipt' WHEN contains(lower(replace(coalesce(CASE WHEN failed_pages = 0 THEN body ELSE '' END, ''), 'İ', 'i' || chr(775))), 'report') THEN 'Report' ELSE 'Unknown' END AS document_type,
           failed_pages = 0 AND turned AS rotated
    FROM docs)
SELECT document_type, count(*) AS documents, count(*) FILTER (WHERE rotated) AS rotated
FROM typed GROUP BY document_type
