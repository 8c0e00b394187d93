SELECT listener_id, song_name, artist_name, played_at, play_time
FROM delivered_items LEFT JOIN history_marks USING (listener_id)
WHERE play_time > coalesce(mark, '-infinity')
