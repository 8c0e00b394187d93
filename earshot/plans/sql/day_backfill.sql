SELECT listener_id, page_seq, pos, song_name, artist_name, played_at, played_at[:10] AS date_timestamp
FROM refetched_items AS item
WHERE NOT EXISTS (
    SELECT 1 FROM backfill_pages AS newer
    WHERE newer.listener_id = item.listener_id AND newer.page_seq > item.page_seq
      AND newer.items[-1].played_at[:10] <> '2024-01-30'
)
