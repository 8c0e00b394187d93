SELECT listener_id, song_name, artist_name, play_time, play_time::DATE AS play_date,
       min(played_at) AS played_at, count(*) AS copies
FROM history
WHERE play_time IS NOT NULL
GROUP BY ALL
