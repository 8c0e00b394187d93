SELECT listener_id, play_time::DATE AS play_date, artist_name, count(*) AS plays,
       count(*) FILTER (only_polled) AS added
FROM (
    SELECT *, false AS only_polled FROM plays
    UNION ALL SELECT *, true FROM (FROM polled_plays EXCEPT FROM plays)
)
GROUP BY ALL
