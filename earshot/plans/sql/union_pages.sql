SELECT listener_id, item.track.name AS song_name, item.track.artists[1].name AS artist_name,
       item.played_at AS played_at, item.played_at[:10] AS date_timestamp
FROM (
    SELECT listener_id, unnest(items) AS item FROM feed_pages
    UNION ALL SELECT listener_id, unnest(items) FROM backfill_pages
)
