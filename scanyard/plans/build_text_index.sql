WITH texts AS (
    SELECT id, regexp_extract_all(extracted_text, '[\p{L}\p{M}\p{N}]+') AS words FROM doc_store),
  places AS (
    SELECT id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS position FROM texts),
  entries AS (
    SELECT lower(replace(word, 'İ', 'i' || chr(775))) AS word, id,
           list(CAST(position AS INTEGER) ORDER BY position) AS positions
    FROM places GROUP BY ALL)
SELECT word, id, positions, count(*) OVER (PARTITION BY word) AS documents FROM entries
