WITH firsts AS (SELECT basename, min(id) AS first_id FROM doc_store WHERE basename IS NOT NULL GROUP BY basename)
SELECT CAST(timezone('UTC', e.requested_at) AS DATE) AS day, count(*) AS requests,
       count(DISTINCT e.basename) AS names,
       count(*) FILTER (WHERE coalesce(e.flag, false)) AS set_requests,
       count(*) FILTER (WHERE NOT coalesce(e.flag, false)) AS clear_requests,
       count(*) FILTER (WHERE f.first_id IS NULL OR f.first_id > e.store_max_id) AS unmatched_requests
FROM flag_events e LEFT JOIN firsts f ON f.basename = e.basename
GROUP BY 1
