WITH req AS (SELECT DISTINCT basename FROM flag_events),
  firsts AS (SELECT basename, arg_min(extracted_text, id) AS t, arg_min(flagged_for_reprocessing, id) AS f,
                    min(id) AS first_id
             FROM doc_store WHERE basename IS NOT NULL GROUP BY basename)
SELECT req.basename, coalesce(firsts.t, '[No extracted text found.]') AS text,
       CASE WHEN firsts.t IS NULL THEN false ELSE coalesce(firsts.f, false) END AS flagged
FROM req LEFT JOIN firsts USING (basename)
