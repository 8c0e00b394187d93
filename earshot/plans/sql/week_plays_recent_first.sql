SELECT listener_id,
       row_number() OVER (PARTITION BY listener_id ORDER BY play_time DESC, song_name, artist_name) AS position,
       song_name, artist_name, play_time AS played_at
FROM archived_plays
WHERE play_time >= DATE '2024-01-30' - 7
