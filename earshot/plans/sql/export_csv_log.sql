SELECT listener_id,
       row_number() OVER (
           PARTITION BY listener_id ORDER BY play_time, plays.song_name, plays.artist_name
       ) - 1 AS row_index,
       nullif(song_name, '') AS song_name, nullif(artist_name, '') AS artist_name,
       strftime(play_time, '%Y-%m-%dT%H:%M:%S.%fZ') AS played_at
FROM plays
