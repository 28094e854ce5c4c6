WITH n AS (
    SELECT id, regexp_extract(file_name, '(?s)[^/\\]*$') AS name,
           regexp_extract(file_name, '(?s)^(.*)[/\\]', 1) AS folder FROM doc_store),
  s AS (SELECT *, CASE WHEN regexp_matches(name, '^(?s)(.*[^.].*)\.[^.]*$') THEN regexp_extract(name, '^(?s)(.*[^.].*)\.[^.]*$', 1) ELSE name END AS stem FROM n)
SELECT id, name, folder, stem, stem || '_corrected.pdf' AS corrected_name,
       'C:\PDF-Processing\PDF_final\' || name AS archive_path
FROM s
