SELECT listener_id,
       row_number() OVER (PARTITION BY listener_id ORDER BY count(song_name) DESC, song_name)::INTEGER AS rank,
       song_name, count(song_name) AS total
FROM week_plays
GROUP BY listener_id, song_name
QUALIFY rank <= 5
