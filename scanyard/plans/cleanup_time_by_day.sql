SELECT CAST(logged_at AS DATE) AS day, step, count(*) AS rows,
       CAST(sum(CAST(seconds AS DECIMAL(38, 3))) AS DOUBLE) AS total_seconds
FROM (SELECT DISTINCT * FROM stage_timings)
GROUP BY day, step
