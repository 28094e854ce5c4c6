WITH p AS (SELECT DISTINCT * FROM size_polls),
  st AS (SELECT path, min(polled_at) AS start, count(*) AS all_polls FROM p GROUP BY path),
  w AS (
    SELECT p.*, st.start, st.all_polls,
           row_number() OVER win AS n,
           last_value(CASE WHEN readable AND size IS NOT NULL THEN size END IGNORE NULLS)
             OVER (win ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM p JOIN st USING (path)
    WINDOW win AS (PARTITION BY p.path ORDER BY polled_at, size NULLS FIRST, readable)),
  dec AS (
    SELECT path, min(n) FILTER (WHERE (readable AND size IS NOT NULL AND size = prev)
                                   OR polled_at > start + INTERVAL 60 SECOND) AS dn
    FROM w GROUP BY path),
  decided AS (
    SELECT st.path, st.start,
           CASE WHEN dec.dn IS NULL THEN 'pending'
                WHEN w.readable AND w.size IS NOT NULL AND w.size = w.prev THEN 'ready'
                ELSE 'timed_out' END AS outcome,
           w.polled_at AS decided_at,
           CAST(coalesce(dec.dn, st.all_polls) AS INTEGER) AS polls_used,
           CASE WHEN w.readable AND w.size IS NOT NULL AND w.size = w.prev THEN w.size END AS final_size
    FROM st JOIN dec USING (path) LEFT JOIN w ON w.path = st.path AND w.n = dec.dn),
  d AS (
    SELECT CAST(timezone('UTC', decided_at) AS DATE) AS day, outcome,
           (epoch_us(decided_at) - epoch_us(start)) / 1000000.0 AS wait
    FROM decided WHERE outcome <> 'pending')
SELECT day, count(*) FILTER (WHERE outcome = 'ready') AS ready,
       count(*) FILTER (WHERE outcome = 'timed_out') AS timed_out,
       avg(wait) FILTER (WHERE outcome = 'ready') AS mean_wait_s,
       max(wait) FILTER (WHERE outcome = 'ready') AS max_wait_s
FROM d GROUP BY day
