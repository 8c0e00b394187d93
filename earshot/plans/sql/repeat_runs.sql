SELECT listener_id, min(play_time) AS first_play, song_name, artist_name, max(play_time) AS last_play,
       count(*) AS plays
FROM (
    SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY play_time, song_name, artist_name)
              - row_number() OVER (PARTITION BY listener_id, song_name, artist_name ORDER BY play_time) AS run
    FROM plays
)
WHERE song_name IS NOT NULL AND artist_name IS NOT NULL
GROUP BY listener_id, song_name, artist_name, run
HAVING count(*) >= 3
