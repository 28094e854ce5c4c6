SELECT CAST(processed_at AS DATE) AS day, count(*) AS documents,
       count(*) FILTER (WHERE orientation_corrected) AS rotated,
       CAST(count(*) FILTER (WHERE orientation_corrected) AS DOUBLE) / count(*) AS share
FROM doc_store WHERE processed_at IS NOT NULL GROUP BY ALL
