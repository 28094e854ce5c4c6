SELECT doc_key, page_idx, coalesce(CASE WHEN regexp_full_match(trim(string_split(list_filter(string_split(osd, chr(10)), lambda x: contains(x, 'Rotate:'))[1], ':')[2], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+') THEN TRY_CAST(trim(string_split(list_filter(string_split(osd, chr(10)), lambda x: contains(x, 'Rotate:'))[1], ':')[2], ' ' || chr(9) || chr(13)) AS INTEGER) END, 0) AS rotation, coalesce(CASE WHEN regexp_full_match(trim(string_split(list_filter(string_split(osd, chr(10)), lambda x: contains(x, 'Rotate:'))[1], ':')[2], ' ' || chr(9) || chr(13)), '[+-]?[0-9]+') THEN TRY_CAST(trim(string_split(list_filter(string_split(osd, chr(10)), lambda x: contains(x, 'Rotate:'))[1], ':')[2], ' ' || chr(9) || chr(13)) AS INTEGER) END, 0) <> 0 AS corrected
FROM (SELECT DISTINCT doc_key, page_idx, osd FROM page_text)
