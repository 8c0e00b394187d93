SELECT listener_id, song_name, artist_name, play_time FROM week_plays
