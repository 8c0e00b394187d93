SELECT listener_id,
       row_number() OVER (PARTITION BY listener_id ORDER BY count(artist_name) DESC, artist_name)::INTEGER AS rank,
       artist_name AS artist, count(artist_name) AS artist_song_count
FROM archived_plays
WHERE play_time >= DATE '2024-01-30' - 7
GROUP BY listener_id, artist_name
QUALIFY rank <= 5
