SELECT listener_id,
       row_number() OVER (PARTITION BY listener_id ORDER BY count(artist_name) DESC, artist_name)::INTEGER AS rank,
       artist_name, count(artist_name) AS total
FROM week_plays
GROUP BY listener_id, artist_name
QUALIFY rank <= 5
