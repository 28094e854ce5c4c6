WITH t AS (SELECT DISTINCT * FROM stage_timings),
  pg AS (
    SELECT stem, page_idx, CAST(sum(CAST(seconds AS DECIMAL(38, 3))) AS DOUBLE) AS total_seconds,
           CAST(count(DISTINCT step) AS INTEGER) AS steps
    FROM t GROUP BY stem, page_idx),
  r AS (SELECT CAST(row_number() OVER (ORDER BY total_seconds DESC, stem, page_idx) AS INTEGER) AS rank, * FROM pg)
SELECT rank, stem, page_idx, total_seconds, steps FROM r WHERE rank <= 20
