WITH docs AS (
    SELECT doc_key, count(*) AS page_count, count(error) AS failed_pages,
           string_agg(coalesce(text, ''), '' ORDER BY page_idx) AS body,
           bool_or(coalesce(CASE WHEN regexp_full_match(trim(string_split(list_filter(string_split(osd, chr(10)), lambda x: contains(x, 'Rotate:'))[1], ':')[2], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+') THEN TRY_CAST(trim(string_split(list_filter(string_split(osd, chr(10)), lambda x: contains(x, 'Rotate:'))[1], ':')[2], ' ' || chr(9) || chr(13)) AS INTEGER) END, 0) <> 0) AS turned
    FROM (SELECT DISTINCT * FROM page_text) GROUP BY doc_key)
SELECT doc_key, CAST(page_count AS INTEGER) AS page_count, CAST(failed_pages AS INTEGER) AS failed_pages,
       CASE WHEN failed_pages = 0 THEN body ELSE '' END AS extracted_text,
       failed_pages = 0 AND turned AS orientation_corrected,
       CASE WHEN failed_pages = 0 THEN 'ok' ELSE 'failed' END AS status
FROM docs
