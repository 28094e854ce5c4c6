SELECT doc_key, page_idx, x1, y1, x2, y2, CASE WHEN abs(degrees(atan2(y2 - y1, x2 - x1))) <= 10 OR abs(degrees(atan2(y2 - y1, x2 - x1))) >= 170 THEN 'horizontal' WHEN abs(abs(degrees(atan2(y2 - y1, x2 - x1))) - 90) <= 10 THEN 'vertical' ELSE 'neither' END AS kind FROM line_segments
