WITH numbered AS (
    SELECT listener_id, song_name, artist_name, min(played_at) AS first_text, row_number() OVER (
        PARTITION BY listener_id ORDER BY play_time, song_name, artist_name
    ) - 1 AS place
    FROM log_records
    GROUP BY listener_id, song_name, artist_name, play_time
)
SELECT listener_id, place AS row_index, array_to_string(list_transform(
    [place::VARCHAR, coalesce(song_name, ''), coalesce(artist_name, ''), first_text],
    lambda field: if(regexp_matches(field, '[",\r\n]'), '"' || replace(field, '"', '""') || '"', field)
), ',') AS csv_line
FROM numbered
