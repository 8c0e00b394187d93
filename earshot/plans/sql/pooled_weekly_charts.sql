SELECT chart, row_number() OVER (PARTITION BY chart ORDER BY count(name) DESC, name)::INTEGER AS rank,
       name, count(name) AS total
FROM (
    SELECT 'songs' AS chart, song_name AS name FROM week_plays
    UNION ALL SELECT 'artists', artist_name FROM week_plays
)
GROUP BY chart, name
QUALIFY rank <= 5
