WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY basename ORDER BY moved_at DESC, move_id DESC) AS rn,
           count(*) OVER (PARTITION BY basename) AS moves
    FROM archive_moves)
SELECT basename, move_id, archive_path, moved_at, length, moves FROM r WHERE rn = 1
