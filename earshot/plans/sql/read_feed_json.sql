SELECT payload_id, row_index, listener_id, song_name, artist_name, played_at FROM response_texts
