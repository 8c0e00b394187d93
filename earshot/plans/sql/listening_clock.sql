SELECT listener_id, iso_weekday, hour_of_day, count(*) AS plays,
       count(*) / sum(count(*)) OVER listener AS share,
       row_number() OVER (listener ORDER BY count(*) DESC, iso_weekday, hour_of_day) = 1 AS is_peak
FROM (SELECT *, isodow(play_time)::INTEGER AS iso_weekday, hour(play_time)::INTEGER AS hour_of_day FROM plays)
GROUP BY listener_id, iso_weekday, hour_of_day
WINDOW listener AS (PARTITION BY listener_id)
