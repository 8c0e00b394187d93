SELECT listener_id, played_at, count(*) AS copies, count(DISTINCT (song_name, artist_name)) AS variants
FROM play_history
GROUP BY listener_id, played_at
HAVING copies > 1
