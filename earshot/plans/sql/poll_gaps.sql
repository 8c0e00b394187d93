SELECT listener_id, page_seq, lag(page_seq) OVER polls AS previous_page_seq,
       lag(max(play_time)) OVER polls AS gap_start, min(play_time) AS gap_end
FROM page_items
GROUP BY listener_id, page_seq
HAVING count(play_time) > 0
WINDOW polls AS (PARTITION BY listener_id ORDER BY page_seq)
QUALIFY count(*) >= 20 AND gap_end > gap_start
