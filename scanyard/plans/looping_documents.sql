WITH pages AS (
    SELECT DISTINCT doc_key, page_idx,
           sha256(trim(regexp_replace(regexp_replace(lower(replace(coalesce(text, ''), 'İ', 'i' || chr(775))), '[0-9]+', '#', 'g'),
                                      '[ \t\n\x0B\f\r]+', ' ', 'g'), ' ')) AS h
    FROM (SELECT DISTINCT doc_key, page_idx, text FROM page_text)),
  per_text AS (SELECT doc_key, h, count(*) AS n FROM pages GROUP BY doc_key, h),
  docs AS (SELECT doc_key, sum(n) AS pages, count(*) AS distinct_texts, max(n) AS top_repeat
           FROM per_text GROUP BY doc_key)
SELECT doc_key, CAST(pages AS BIGINT) AS pages, distinct_texts, top_repeat,
       top_repeat / pages AS repeat_share,
       pages >= 10 AND top_repeat / pages >= 0.5 AS looping
FROM docs
