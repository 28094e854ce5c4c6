SELECT id, coalesce(strftime(processed_at, '%Y-%m-%d %H:%M:%S'), 'N/A') AS display FROM doc_store
