WITH loaded AS (
    SELECT * FROM plays
    UNION
    SELECT listener_id, song_name, artist_name, play_time
    FROM polled_plays LEFT JOIN history_marks USING (listener_id)
    WHERE mark IS NULL OR play_time > mark
),
week AS (
    SELECT * FROM loaded WHERE play_time >= DATE '2024-01-30' - 7
),
entries AS (
    SELECT *, 'songs' AS chart, song_name AS name FROM week
    UNION ALL SELECT *, 'artists', artist_name FROM week
)
SELECT listener_id, chart,
       row_number() OVER (PARTITION BY listener_id, chart ORDER BY count(*) DESC, name)::INTEGER AS rank,
       name, count(*) AS total
FROM entries
WHERE name IS NOT NULL
GROUP BY listener_id, chart, name
QUALIFY rank <= 5
