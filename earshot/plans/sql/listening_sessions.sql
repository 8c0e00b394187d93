WITH paused AS (
    SELECT *, play_time > lag(play_time, 1, '-infinity') OVER (PARTITION BY listener_id ORDER BY play_time)
                          + INTERVAL 30 MINUTES AS starts
    FROM plays
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY listener_id ORDER BY play_time) AS session_no
    FROM paused
)
SELECT listener_id, session_no, min(play_time) AS first_play, max(play_time) AS last_play,
       count(*) AS plays, count(DISTINCT artist_name) AS artists
FROM numbered
GROUP BY listener_id, session_no
