SELECT listener_id, page_seq, make_timestamp(epoch_us(fetched_at)) AS fetched_at, pos,
       song_name, artist_name, played_at
FROM delivered_items
