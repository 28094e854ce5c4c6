WITH f AS (
    SELECT *, regexp_extract(path, '[^/]*$') AS basename FROM inbox_files WHERE starts_with(path, '/srv/fax/inbox/') AND strpos(substr(path, 16), '/') = 0
      AND (ends_with(lower(path), '.pdf') OR ends_with(lower(path), '.tif') OR ends_with(lower(path), '.tiff'))),
  r AS (
    SELECT *, row_number() OVER (PARTITION BY basename ORDER BY modification_time DESC, path DESC, length DESC) AS rn,
           count(*) OVER (PARTITION BY basename) AS versions
    FROM f)
SELECT basename, 'C:\PDF-Processing\PDF_final\' || basename AS archive_path, path AS source_path,
       modification_time, length, versions
FROM r WHERE rn = 1
