SELECT listener_id, mark AS history_mark, archive_mark, log_tail, log_latest
FROM history_marks
FULL JOIN (SELECT listener_id, max(play_time) AS archive_mark FROM archive GROUP BY listener_id)
    USING (listener_id)
FULL JOIN (SELECT DISTINCT listener_id FROM play_log) USING (listener_id)
LEFT JOIN log_marks USING (listener_id)
