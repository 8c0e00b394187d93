WITH weeks AS (
    SELECT *, date_trunc('week', play_time)::DATE AS week_start FROM plays
),
entries AS (
    SELECT *, 'songs' AS chart, song_name AS name FROM weeks
    UNION ALL SELECT *, 'artists', artist_name FROM weeks
)
SELECT listener_id, week_start, chart,
       row_number() OVER (PARTITION BY listener_id, week_start, chart ORDER BY count(*) DESC, name)::INTEGER AS rank,
       name, count(*) AS total
FROM entries
WHERE name IS NOT NULL
GROUP BY listener_id, week_start, chart, name
QUALIFY rank <= 5
