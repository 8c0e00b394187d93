WITH weeks AS (
    SELECT DISTINCT listener_id, date_trunc('week', play_time)::DATE AS week FROM plays
),
members AS (
    SELECT listener_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks GROUP BY listener_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(*) AS listeners, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks JOIN members USING (listener_id)
GROUP BY cohort_week, weeks_since, cohort_size
