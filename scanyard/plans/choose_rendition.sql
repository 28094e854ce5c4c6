WITH f AS (
    SELECT sha256(path || chr(0) || CAST(epoch_us(modification_time) AS VARCHAR) || chr(0) || CAST(length AS VARCHAR)) AS doc_key, path
    FROM inbox_files
    WHERE starts_with(path, '/srv/fax/inbox/') AND strpos(substr(path, 16), '/') = 0
      AND (ends_with(lower(path), '.pdf') OR ends_with(lower(path), '.tif') OR ends_with(lower(path), '.tiff'))),
  img AS (
    SELECT doc_key, count(*) AS pages,
           count(*) FILTER (WHERE image IS NULL OR image.width <= 0 OR image.height <= 0 OR error IS NOT NULL) AS bad_pages
    FROM page_images GROUP BY doc_key),
  txt AS (
    SELECT doc_key, count(error) AS failed_text,
           bool_or(coalesce(CASE WHEN regexp_full_match(trim(string_split(list_filter(string_split(osd, chr(10)), lambda x: contains(x, 'Rotate:'))[1], ':')[2], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+') THEN TRY_CAST(trim(string_split(list_filter(string_split(osd, chr(10)), lambda x: contains(x, 'Rotate:'))[1], ':')[2], ' ' || chr(9) || chr(13)) AS INTEGER) END, 0) <> 0) AS turned
    FROM page_text GROUP BY doc_key),
  j AS (
    SELECT f.doc_key, f.path, coalesce(txt.turned, false) AS turned,
           coalesce(coalesce(img.pages, 0) > 0 AND img.bad_pages = 0 AND coalesce(txt.failed_text, 0) = 0, false) AS assembled
    FROM f LEFT JOIN img USING (doc_key) LEFT JOIN txt USING (doc_key))
SELECT doc_key, path, turned, assembled,
       CASE WHEN turned AND assembled THEN 'corrected' ELSE 'original' END AS rendition,
       CASE WHEN turned AND assembled
            THEN regexp_extract(path, '^(.*)[/\\]', 1) || '/' ||
                 CASE WHEN regexp_matches(regexp_extract(path, '[^/]*$'), '^(.*[^.].*)\.[^.]*$')
                      THEN regexp_extract(regexp_extract(path, '[^/]*$'), '^(.*[^.].*)\.[^.]*$', 1)
                      ELSE regexp_extract(path, '[^/]*$') END || '_corrected.pdf'
            ELSE path END AS rendition_path
FROM j
