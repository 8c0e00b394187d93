SELECT listener_id,
       row_number() OVER (PARTITION BY listener_id ORDER BY count(song_name) DESC, song_name)::INTEGER AS rank,
       song_name AS song, count(song_name) AS song_count
FROM archived_plays
WHERE play_time >= DATE '2024-01-30' - 7
GROUP BY listener_id, song_name
QUALIFY rank <= 5
