SELECT DISTINCT listener_id, song_name, artist_name, play_time AS played_at FROM archive
