WITH latest AS (
    SELECT basename, arg_max(move_id, (moved_at, move_id)) AS move_id FROM archive_moves GROUP BY basename)
SELECT 'missing_file' AS kind, basename, id, CAST(NULL AS BIGINT) AS move_id
FROM doc_store
WHERE basename IS NOT NULL AND basename <> '' AND basename NOT IN (SELECT basename FROM archive_moves)
UNION ALL
SELECT 'orphan_file' AS kind, basename, CAST(NULL AS BIGINT) AS id, move_id
FROM latest
WHERE basename NOT IN (SELECT basename FROM doc_store WHERE basename IS NOT NULL AND basename <> '')
