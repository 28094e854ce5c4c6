WITH f AS (
    SELECT sha256(path || chr(0) || CAST(epoch_us(modification_time) AS VARCHAR) || chr(0) || CAST(length AS VARCHAR)) AS doc_key,
           path, modification_time
    FROM inbox_files
    WHERE starts_with(path, '/srv/fax/inbox/') AND strpos(substr(path, 16), '/') = 0
      AND (ends_with(lower(path), '.pdf') OR ends_with(lower(path), '.tif') OR ends_with(lower(path), '.tiff'))),
  p AS (SELECT doc_key, count(error) AS errors FROM page_text GROUP BY doc_key),
  j AS (
    SELECT CAST(modification_time AT TIME ZONE 'UTC' AS DATE) AS day,
           CASE WHEN ends_with(lower(path), '.pdf') THEN 'pdf' ELSE 'tiff' END AS format,
           p.errors IS NULL OR p.errors > 0 AS failed
    FROM f LEFT JOIN p USING (doc_key))
SELECT day, format, count(*) AS files, count(*) FILTER (WHERE failed) AS failed_files,
       count(*) FILTER (WHERE failed) / count(*) AS failed_share
FROM j GROUP BY day, format
