SELECT id, CAST(coalesce(length(extracted_text), 0) AS INTEGER) AS text_length,
       substring(trim(regexp_replace(extracted_text, '[ \t\r\n\f\v]+', ' ', 'g'), ' '), 1, 200) AS preview
FROM doc_store
