WITH stored AS (
    SELECT * FROM plays
    QUALIFY row_number() OVER (PARTITION BY listener_id, play_time ORDER BY song_name, artist_name) = 1
),
offered AS (
    SELECT * FROM refetched_items WHERE play_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listener_id, play_time ORDER BY page_seq DESC, pos) = 1
)
SELECT listener_id, play_time,
       coalesce(offered.song_name, stored.song_name) AS song_name,
       coalesce(offered.artist_name, stored.artist_name) AS artist_name,
       CASE WHEN stored.play_time IS NULL THEN 'inserted'
            WHEN coalesce(offered.song_name, stored.song_name) IS DISTINCT FROM stored.song_name
              OR coalesce(offered.artist_name, stored.artist_name) IS DISTINCT FROM stored.artist_name
            THEN 'updated' ELSE 'kept' END AS action
FROM stored FULL JOIN offered USING (listener_id, play_time)
