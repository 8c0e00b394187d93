SELECT listener_id, artist_name, count(artist_name) AS total FROM week_plays GROUP BY ALL
