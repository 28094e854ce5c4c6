WITH clicks AS (SELECT basename, count(*) AS c FROM flag_events GROUP BY basename),
  firsts AS (SELECT basename, arg_min(coalesce(flagged_for_reprocessing, false), id) AS f
             FROM doc_store WHERE basename IS NOT NULL GROUP BY basename)
SELECT s.id, CASE WHEN clicks.c IS NOT NULL AND firsts.f IS NOT NULL THEN firsts.f <> (clicks.c % 2 = 1)
                  ELSE coalesce(s.flagged_for_reprocessing, false) END AS flagged
FROM doc_store s LEFT JOIN clicks ON clicks.basename = s.basename LEFT JOIN firsts ON firsts.basename = s.basename
