WITH f AS (SELECT path, modification_time, length, sha256(path || chr(0) || CAST(epoch_us(modification_time) AS VARCHAR) || chr(0) || CAST(length AS VARCHAR)) AS doc_key FROM inbox_files),
  pg AS (SELECT doc_key, count(error) AS failed FROM page_text GROUP BY doc_key),
  r AS (
    SELECT path, modification_time, f.doc_key,
           CASE WHEN starts_with(path, '/srv/fax/inbox/') AND strpos(substr(path, 16), '/') > 0 THEN 'not_in_inbox'
                WHEN CASE WHEN ends_with(lower(path), '.pdf') THEN 'pdf' WHEN ends_with(lower(path), '.tif') OR ends_with(lower(path), '.tiff') THEN 'tiff' ELSE 'unsupported' END = 'unsupported' THEN 'unsupported'
                WHEN length = 0 THEN 'empty'
                WHEN pg.failed IS NULL OR pg.failed > 0 THEN 'failed' END AS reason
    FROM f LEFT JOIN pg USING (doc_key))
SELECT * FROM r WHERE reason IS NOT NULL
