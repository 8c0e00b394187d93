SELECT listener_id, page_seq, max(pos) OVER (PARTITION BY listener_id, page_seq) - pos AS pos,
       song_name, artist_name, played_at
FROM delivered_items
