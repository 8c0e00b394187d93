SELECT listener_id, nullif(song_name, '') AS song_name, nullif(artist_name, '') AS artist_name, play_time,
       bool_or(store = 'history') AS in_history, bool_or(store = 'archive') AS in_archive,
       bool_or(store = 'log') AS in_log
FROM (
    SELECT *, 'history' AS store FROM plays
    UNION ALL SELECT *, 'archive' FROM archived_plays
    UNION ALL SELECT listener_id, song_name, artist_name, play_time, 'log' FROM log_records
)
GROUP BY 1, 2, 3, 4
