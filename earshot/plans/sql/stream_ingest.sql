SELECT listener_id, page_seq, song_name, artist_name, played_at, play_time, play_time::DATE AS play_date
FROM delivered_items
WHERE play_time IS NOT NULL
