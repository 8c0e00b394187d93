SELECT listener_id, row_index, nullif(song_name, '') AS song_name, nullif(artist_name, '') AS artist_name,
       played_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY page_seq, pos DESC) - 1 AS row_index
    FROM page_items
) LEFT JOIN log_marks USING (listener_id)
WHERE play_time > coalesce(log_tail, '-infinity')
