SELECT listener_id, artist_name, min(play_time) AS first_played,
       first(song_name ORDER BY play_time, song_name) AS first_song, count(*) AS plays
FROM plays
WHERE artist_name IS NOT NULL
GROUP BY listener_id, artist_name
HAVING first_played >= DATE '2024-01-30' - 7
