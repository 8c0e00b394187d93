SELECT listener_id, page_seq, pos, song_name, artist_name, play_time, mark
FROM delivered_items LEFT JOIN history_marks USING (listener_id)
