SELECT error, count(DISTINCT (doc_key, page_idx)) AS pages, count(DISTINCT doc_key) AS documents
FROM page_text WHERE error IS NOT NULL GROUP BY error
