WITH days AS (
    SELECT *, day = min(day) OVER (PARTITION BY listener_id) AS is_first
    FROM (SELECT DISTINCT listener_id, play_time::DATE AS day FROM plays)
)
SELECT play_date, count(*) FILTER (is_first AND day = play_date) AS new_listeners,
       count(*) FILTER (day = play_date) AS active_1d,
       count(DISTINCT listener_id) FILTER (day > play_date - 7) AS active_7d,
       count(DISTINCT listener_id) AS active_28d
FROM (SELECT DISTINCT day AS play_date FROM days) JOIN days ON day BETWEEN play_date - 27 AND play_date
GROUP BY play_date
