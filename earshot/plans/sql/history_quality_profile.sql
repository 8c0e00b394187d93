SELECT listener_id, count(*) AS row_count,
       count(*) FILTER (coalesce(song_name, '') = '') AS missing_song,
       count(*) FILTER (coalesce(artist_name, '') = '') AS missing_artist,
       count(*) - count(play_time) AS unreadable_time,
       count(*) FILTER (play_time > TIMESTAMP '2024-01-31') AS future_time,
       count(play_time)
           - count(DISTINCT (song_name, artist_name, play_time)) FILTER (play_time IS NOT NULL) AS repeated_rows,
       min(play_time) AS first_play, max(play_time) AS last_play
FROM history
GROUP BY listener_id
