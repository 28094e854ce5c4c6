SELECT count(*) AS total, count(*) FILTER (WHERE orientation_corrected) AS rotated,
       count(*) FILTER (WHERE flagged_for_reprocessing) AS flagged
FROM doc_store
