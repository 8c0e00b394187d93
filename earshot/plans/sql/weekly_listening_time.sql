WITH spans AS (
    SELECT listener_id, date_trunc('week', play_time)::DATE AS week_start, duration_ms IS NULL AS estimated,
           epoch_us(play_time) AS starts,
           starts + 1000 * coalesce(duration_ms, (SELECT quantile_disc(duration_ms, 0.5) FROM tracks), 0) AS ends
    FROM plays LEFT JOIN tracks USING (song_name, artist_name)
),
changes AS (
    SELECT listener_id, week_start, estimated, unnest([starts, ends]) AS micros, unnest([1, -1]) AS change
    FROM spans
),
stretches AS (
    SELECT *, sum(change) OVER in_order AS playing, lead(micros) OVER in_order - micros AS lasts
    FROM changes
    WINDOW in_order AS (PARTITION BY listener_id, week_start ORDER BY micros)
)
SELECT listener_id, week_start, count(*) FILTER (change = 1) AS plays,
       count(*) FILTER (change = 1 AND estimated) AS estimated_plays,
       coalesce(sum(lasts) FILTER (playing > 0), 0) / 1000000 AS listening_seconds
FROM stretches
GROUP BY listener_id, week_start
