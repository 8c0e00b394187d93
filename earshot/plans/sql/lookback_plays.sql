SELECT listener_id, page_seq, pos, song_name, artist_name, played_at, played_at[:10] AS date_timestamp,
       epoch(date_trunc('second', play_time))::BIGINT AS epoch_seconds
FROM page_items
WHERE play_time > TIMESTAMP '2024-01-31' - INTERVAL 2 HOURS
