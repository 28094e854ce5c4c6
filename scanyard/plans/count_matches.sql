WITH m AS (
    SELECT id, CASE WHEN extracted_text IS NULL OR extracted_text = '' THEN NULL
                    ELSE CAST(len(regexp_extract_all(extracted_text, '(?i)Invoice')) AS INTEGER) END AS matches
    FROM doc_store)
SELECT id, matches, CASE WHEN matches IS NULL THEN NULL WHEN matches = 1 THEN '1 match'
                         ELSE CAST(matches AS VARCHAR) || ' matches' END AS label
FROM m
