WITH k AS (SELECT doc_key, page_idx, CASE WHEN abs(degrees(atan2(y2 - y1, x2 - x1))) <= 10 OR abs(degrees(atan2(y2 - y1, x2 - x1))) >= 170 THEN 'horizontal' WHEN abs(abs(degrees(atan2(y2 - y1, x2 - x1))) - 90) <= 10 THEN 'vertical' ELSE 'neither' END AS kind FROM line_segments)
SELECT doc_key, page_idx, count(*) FILTER (WHERE kind = 'horizontal') AS horizontal,
       count(*) FILTER (WHERE kind = 'vertical') AS vertical,
       count(*) FILTER (WHERE kind = 'neither') AS neither, count(*) AS total
FROM k GROUP BY doc_key, page_idx
