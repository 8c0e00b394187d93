WITH devices AS (
    SELECT listener_id,
           floor(count(DISTINCT page_seq) / count(DISTINCT epoch_us(fetched_at) // 10800000000) + 0.5) AS pages
    FROM feed_pages GROUP BY listener_id
),
places AS (
    SELECT *, 20 * coalesce(pages, 1) AS room, row_number() OVER (
        PARTITION BY interval_hours, listener_id, time_bucket(to_hours(interval_hours), play_time)
    ) AS place
    FROM plays LEFT JOIN devices USING (listener_id), unnest([1, 2, 3, 6, 12, 24]) AS intervals(interval_hours)
)
SELECT interval_hours, count(*) FILTER (place = 1) AS useful_polls,
       count(*) FILTER (place = room + 1) AS overflowing_polls,
       count(DISTINCT listener_id) FILTER (place > room) AS listeners_affected,
       count(*) FILTER (place > room) AS missed_plays, missed_plays / count(*) AS missed_share
FROM places
GROUP BY interval_hours
