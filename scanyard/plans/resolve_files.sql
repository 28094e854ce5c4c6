WITH req AS (SELECT DISTINCT basename FROM flag_events),
  firsts AS (SELECT basename, arg_min(file_name, id) AS file_name FROM doc_store WHERE basename IS NOT NULL GROUP BY basename),
  files AS (SELECT DISTINCT archive_path FROM archive_moves)
SELECT req.basename,
       CASE WHEN firsts.basename IS NULL THEN 'document not found'
            WHEN firsts.file_name IN (SELECT archive_path FROM files) THEN 'stored_path'
            WHEN 'C:\PDF-Processing\PDF_final\' || req.basename IN (SELECT archive_path FROM files) THEN 'archive_path'
            ELSE 'file not found' END AS resolution,
       CASE WHEN firsts.basename IS NULL THEN NULL
            WHEN firsts.file_name IN (SELECT archive_path FROM files) THEN firsts.file_name
            WHEN 'C:\PDF-Processing\PDF_final\' || req.basename IN (SELECT archive_path FROM files)
              THEN 'C:\PDF-Processing\PDF_final\' || req.basename END AS path
FROM req LEFT JOIN firsts USING (basename)
