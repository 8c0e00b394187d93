WITH ranked AS (
    SELECT listener_id, unit, name, count(*) AS total,
           row_number() OVER (PARTITION BY listener_id, unit ORDER BY count(*) DESC, name) AS rank
    FROM (
        SELECT listener_id, 'songs played' AS unit, artist_name AS name FROM week_plays
        UNION ALL SELECT listener_id, 'listens', song_name FROM week_plays
    )
    WHERE name IS NOT NULL
    GROUP BY listener_id, unit, name
),
lines AS (
    SELECT *, chr(10) || rank || '. ' || name || ' with ' || total || ' ' || unit AS line
    FROM ranked WHERE rank <= 5
)
SELECT listener_id, concat(
    'ARTISTS', string_agg(line, '' ORDER BY rank) FILTER (unit = 'songs played'), chr(10), chr(10),
    'SONGS', string_agg(line, '' ORDER BY rank) FILTER (unit = 'listens')
) AS body
FROM (SELECT DISTINCT listener_id FROM week_plays) LEFT JOIN lines USING (listener_id)
GROUP BY listener_id
