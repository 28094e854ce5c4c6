SELECT DATE '2026-06-01' AS day,
       count(*) FILTER (WHERE CAST(processed_at AS DATE) = DATE '2026-06-01') AS processed
FROM doc_store
