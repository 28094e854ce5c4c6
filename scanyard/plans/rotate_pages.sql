WITH angles AS (
    SELECT DISTINCT doc_key, page_idx,
           coalesce(CASE WHEN regexp_full_match(trim(string_split(list_filter(string_split(osd, chr(10)), lambda x: contains(x, 'Rotate:'))[1], ':')[2], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+') THEN TRY_CAST(trim(string_split(list_filter(string_split(osd, chr(10)), lambda x: contains(x, 'Rotate:'))[1], ':')[2], ' ' || chr(9) || chr(13)) AS INTEGER) END, 0) AS rotation
    FROM page_text),
pages AS (
    SELECT p.doc_key, p.page_idx, coalesce(a.rotation, 0) AS rotation,
           ((coalesce(a.rotation, 0) % 360) + 360) % 360 AS a,
           p.image.width AS w, p.image.height AS h, p.image.channels AS c, hex(p.image.data) AS hx
    FROM page_images p LEFT JOIN angles a ON p.doc_key = a.doc_key AND p.page_idx = a.page_idx
    WHERE p.image IS NOT NULL AND p.image.width > 0 AND p.image.height > 0)
SELECT doc_key, page_idx, rotation, a <> 0 AS corrected,
       struct_pack(
           width := CAST(CASE WHEN a IN (90, 270) THEN h ELSE w END AS INTEGER),
           height := CAST(CASE WHEN a IN (90, 270) THEN w ELSE h END AS INTEGER),
           channels := c,
           data := unhex(array_to_string(list_transform(range(w * h * c), lambda i:
               substr(hx, CAST(2 * (CASE a
                   WHEN 90 THEN ((h - 1 - (i // c) % h) * w + (i // c) // h) * c + i % c
                   WHEN 180 THEN ((h - 1 - (i // c) // w) * w + (w - 1 - (i // c) % w)) * c + i % c
                   WHEN 270 THEN (((i // c) % h) * w + (w - 1 - (i // c) // h)) * c + i % c
                   ELSE i END) + 1 AS BIGINT), 2)), ''))) AS image
FROM pages
