WITH cur AS (
    SELECT s.id, arg_max(coalesce(e.flag, false), e.seq) AS ev_flag, count(e.seq) AS n_ev
    FROM doc_store s LEFT JOIN flag_events e ON e.basename = s.basename AND s.id <= e.store_max_id
    GROUP BY s.id),
  flagged AS (
    SELECT s.*, CASE WHEN cur.n_ev > 0 THEN cur.ev_flag ELSE coalesce(s.flagged_for_reprocessing, false) END AS flagged
    FROM doc_store s JOIN cur USING (id))
SELECT id, basename, flagged FROM flagged
