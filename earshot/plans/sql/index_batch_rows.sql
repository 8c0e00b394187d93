SELECT listener_id, page_seq,
       row_number() OVER (PARTITION BY listener_id ORDER BY page_seq, pos DESC) - 1 AS row_index,
       song_name, artist_name, played_at, play_time
FROM page_items
