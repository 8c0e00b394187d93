SELECT listener_id, page_seq, pos, song_name, artist_name, play_time
FROM page_items JOIN page_marks USING (listener_id, page_seq)
WHERE play_time > coalesce(mark, '-infinity')
