SELECT strftime(logged_at, '%Y%m%d') AS day,
       '[' || strftime(logged_at, '%Y-%m-%d %H:%M:%S') || '] ' || stem || '_page_' || CAST(page_idx AS VARCHAR)
         || ' | ' || step || ' | ' || printf('%.3f', seconds) || 's' AS line
FROM stage_timings
