SELECT listener_id, song_name, artist_name, play_time AS played_at
FROM delivered_items
LEFT JOIN (SELECT listener_id, max(play_time) AS mark FROM archive GROUP BY listener_id) USING (listener_id)
WHERE play_time >= coalesce(mark, '-infinity')
