WITH waits AS (
    SELECT listener_id, song_name, artist_name, lead(epoch_us(play_time)) OVER (
        PARTITION BY listener_id ORDER BY play_time, song_name NULLS FIRST, artist_name NULLS FIRST
    ) - epoch_us(play_time) AS micros
    FROM plays
),
heard AS (
    SELECT song_name, artist_name, list(micros // 1000000) AS seconds,
           -quantile_disc(-(micros // 1000000), 0.5) AS own_median
    FROM waits
    WHERE micros <= 1800000000 AND song_name IS NOT NULL AND artist_name IS NOT NULL
    GROUP BY listener_id, song_name, artist_name
),
voted AS (
    SELECT *, -quantile_disc(-own_median, 0.5) OVER (PARTITION BY song_name, artist_name) AS usual_seconds
    FROM heard
)
SELECT song_name, artist_name, usual_seconds, count(*) AS listeners, sum(len(seconds))::BIGINT AS timed_plays,
       avg(len(list_filter(seconds, lambda wait: 2 * wait < usual_seconds)) / len(seconds)) AS skip_share
FROM voted
GROUP BY song_name, artist_name, usual_seconds
