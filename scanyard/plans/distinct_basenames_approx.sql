SELECT strftime(processed_at, '%Y-%m') AS month, count(*) AS rows, count(DISTINCT basename) AS names
FROM doc_store WHERE processed_at IS NOT NULL AND basename IS NOT NULL AND basename <> ''
GROUP BY ALL
