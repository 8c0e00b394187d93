SELECT listener_id, count(*) AS readable_items,
       count(*) FILTER (play_time > coalesce(mark, '-infinity')) AS to_history,
       count(*) FILTER (play_time >= coalesce(archive_mark, '-infinity')) AS to_archive,
       count(DISTINCT (page_seq, pos)) FILTER (play_time > coalesce(log_tail, '-infinity')) AS to_log
FROM delivered_items
LEFT JOIN history_marks USING (listener_id)
LEFT JOIN log_marks USING (listener_id)
LEFT JOIN (SELECT listener_id, max(play_time) AS archive_mark FROM archive GROUP BY listener_id)
    USING (listener_id)
WHERE play_time IS NOT NULL
GROUP BY listener_id
