SELECT listener_id, artist_name, page_seq, play_time, song_name
FROM page_items ANTI JOIN play_history USING (listener_id, artist_name)
WHERE artist_name IS NOT NULL AND play_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listener_id, artist_name ORDER BY page_seq, play_time, song_name) = 1
