SELECT basename, count(*) AS rows, min(id) AS first_id, max(id) AS last_id,
       count(DISTINCT coalesce(flagged_for_reprocessing, false)) > 1 AS conflicting_flags
FROM doc_store WHERE basename IS NOT NULL AND basename <> ''
GROUP BY basename HAVING count(*) >= 2
