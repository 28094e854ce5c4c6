SELECT CAST(timezone('UTC', modification_time) AS DATE) AS day, CASE WHEN ends_with(lower(path), '.pdf') THEN 'pdf' WHEN ends_with(lower(path), '.tif') OR ends_with(lower(path), '.tiff') THEN 'tiff' ELSE 'unsupported' END AS format,
       count(*) AS files, count(*) FILTER (WHERE length = 0) AS empty_files, sum(length) AS bytes
FROM inbox_files GROUP BY ALL
