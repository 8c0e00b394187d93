WITH repeating AS (
    SELECT payload_id FROM response_texts GROUP BY payload_id, played_at HAVING count(*) > 1
)
SELECT listener_id, song_name, artist_name, play_time, min(payload_id) AS payload_id
FROM response_texts
JOIN instants USING (played_at)
LEFT JOIN history_marks USING (listener_id)
WHERE payload_id NOT IN (FROM repeating) AND play_time > coalesce(mark, '-infinity')
GROUP BY ALL
