SELECT sha256(path || chr(0) || CAST(epoch_us(modification_time) AS VARCHAR) || chr(0) || CAST(length AS VARCHAR)) AS doc_key,
       (SELECT coalesce(max(id), 0) FROM doc_store) + row_number() OVER (ORDER BY modification_time, path, length) AS id
FROM inbox_files
WHERE starts_with(path, '/srv/fax/inbox/') AND strpos(substr(path, 16), '/') = 0
      AND (ends_with(lower(path), '.pdf') OR ends_with(lower(path), '.tif') OR ends_with(lower(path), '.tiff'))
