SELECT listener_id, song_name, count(song_name) AS total FROM week_plays GROUP BY ALL
