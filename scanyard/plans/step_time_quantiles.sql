WITH t AS (SELECT DISTINCT * FROM stage_timings),
  r AS (SELECT step, seconds, row_number() OVER (PARTITION BY step ORDER BY seconds) AS rn,
               count(*) OVER (PARTITION BY step) AS n FROM t)
SELECT step, max(n) AS n,
       max(seconds) FILTER (WHERE rn = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
       max(seconds) FILTER (WHERE rn = CAST(ceil(0.9 * n) AS BIGINT)) AS p90,
       max(seconds) FILTER (WHERE rn = CAST(ceil(0.99 * n) AS BIGINT)) AS p99
FROM r GROUP BY step
