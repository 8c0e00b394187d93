WITH days AS (
    SELECT *, day - row_number() OVER (PARTITION BY listener_id ORDER BY day)::INTEGER AS streak
    FROM (SELECT DISTINCT listener_id, play_time::DATE AS day FROM plays)
    WHERE day <= DATE '2024-01-30'
),
runs AS (
    SELECT listener_id, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days
    FROM days GROUP BY listener_id, streak
)
SELECT listener_id, count(*)::INTEGER AS streaks, max(days) AS longest_days,
       first(first_day ORDER BY days DESC, first_day) AS longest_start,
       coalesce(max(days) FILTER (last_day >= DATE '2024-01-29'), 0) AS current_days
FROM runs
GROUP BY listener_id
