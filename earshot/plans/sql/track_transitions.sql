WITH steps AS (
    SELECT *, lead(song_name) OVER listening AS next_song, lead(artist_name) OVER listening AS next_artist,
           lead(play_time) OVER listening AS next_time
    FROM plays
    WHERE song_name IS NOT NULL AND artist_name IS NOT NULL
    WINDOW listening AS (PARTITION BY listener_id ORDER BY play_time, song_name, artist_name)
)
SELECT song_name, artist_name,
       row_number() OVER (track ORDER BY count(*) DESC, next_song, next_artist)::INTEGER AS rank,
       next_song, next_artist, count(*) AS transitions, count(*) / sum(count(*)) OVER track AS share
FROM steps
WHERE next_time <= play_time + INTERVAL 30 MINUTES AND (next_song <> song_name OR next_artist <> artist_name)
GROUP BY song_name, artist_name, next_song, next_artist
WINDOW track AS (PARTITION BY song_name, artist_name)
QUALIFY rank <= 5
