SELECT listener_id, play_time::DATE AS play_date, count(*) AS burst_plays, max(hour_load) AS peak_load,
       first(play_time ORDER BY hour_load DESC, play_time) AS peak_at
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY listener_id ORDER BY epoch_us(play_time) RANGE 3599999999 PRECEDING
    ) AS hour_load
    FROM plays
)
WHERE hour_load > 60
GROUP BY listener_id, play_date
