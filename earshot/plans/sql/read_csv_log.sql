SELECT listener_id, batch_id, row_index, song_name, artist_name, played_at, play_time FROM log_records
