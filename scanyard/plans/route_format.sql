SELECT path, modification_time, CASE WHEN ends_with(lower(path), '.pdf') THEN 'pdf' WHEN ends_with(lower(path), '.tif') OR ends_with(lower(path), '.tiff') THEN 'tiff' ELSE 'unsupported' END AS format,
       CASE CASE WHEN ends_with(lower(path), '.pdf') THEN 'pdf' WHEN ends_with(lower(path), '.tif') OR ends_with(lower(path), '.tiff') THEN 'tiff' ELSE 'unsupported' END WHEN 'pdf' THEN 3 WHEN 'tiff' THEN 6 END AS layout_mode
FROM inbox_files
