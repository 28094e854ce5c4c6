WITH p AS (SELECT DISTINCT * FROM size_polls),
  st AS (SELECT path, min(polled_at) AS start FROM p GROUP BY path),
  w AS (
    SELECT p.*, st.start,
           last_value(CASE WHEN readable AND size IS NOT NULL THEN size END IGNORE NULLS)
             OVER (PARTITION BY p.path ORDER BY polled_at, size NULLS FIRST, readable
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM p JOIN st USING (path)),
  decided AS (
    SELECT DISTINCT ON (path) path, polled_at,
           CASE WHEN coalesce(readable AND size = prev, false) THEN 2 ELSE 3 END AS rank
    FROM w WHERE coalesce(readable AND size = prev, false) OR polled_at > start + INTERVAL 60 SECOND
    ORDER BY path, polled_at, size NULLS FIRST, readable),
  events AS (
    SELECT regexp_extract(path, '[^/]*$') AS name, 1 AS rank, modification_time AS happened_at FROM inbox_files
    UNION ALL SELECT regexp_extract(path, '[^/]*$'), rank, polled_at FROM decided
    UNION ALL SELECT basename, 4, moved_at FROM archive_moves
    UNION ALL SELECT CASE WHEN basename IS NULL OR basename = '' THEN regexp_extract(file_name, '[^/\\]*$') ELSE basename END,
                     5, processed_at AT TIME ZONE 'UTC' FROM doc_store
    UNION ALL SELECT basename, CASE WHEN flag THEN 6 ELSE 7 END, requested_at FROM flag_events)
SELECT name, row_number() OVER (PARTITION BY name ORDER BY happened_at NULLS LAST, rank) AS event_no,
       ['arrived', 'ready', 'timed out', 'archived', 'stored', 'flagged', 'unflagged'][rank] AS event, happened_at
FROM events
