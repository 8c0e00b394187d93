SELECT time_bucket(INTERVAL 3 HOURS, play_time) AS window_start, artist_name,
       count(DISTINCT (listener_id, song_name, play_time)) AS plays, count(DISTINCT listener_id) AS listeners
FROM page_items
WHERE artist_name IS NOT NULL AND epoch_us(fetched_at) - epoch_us(play_time) BETWEEN 0 AND 86400000000
GROUP BY ALL
