SELECT listener_id, song_name, artist_name, played_at, play_time, play_time::DATE AS play_date FROM history
