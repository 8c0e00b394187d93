WITH stored AS (
    SELECT 'play_history' AS store, list(listener_id) AS owners FROM play_history
    UNION ALL SELECT 'play_archive', list(listener_id) FROM play_archive
    UNION ALL SELECT 'play_log', list(listener_id) FROM play_log
    UNION ALL SELECT 'feed_pages', list(listener_id) FROM feed_pages
    UNION ALL SELECT 'backfill_pages', list(listener_id) FROM backfill_pages
    UNION ALL SELECT 'feed_payloads', list(listener_id) FROM feed_payloads
    UNION ALL SELECT 'recipients', list(listener_id) FROM recipients
    UNION ALL SELECT 'plays', list(listener_id) FROM plays
    UNION ALL SELECT 'quarantine', list(listener_id) FROM history WHERE play_time IS NULL
    UNION ALL SELECT 'daily_counts', list(listener_id)
    FROM (SELECT DISTINCT listener_id, play_time::DATE, artist_name FROM plays)
),
entries AS (
    SELECT store, unnest(owners) AS listener_id, false AS asked FROM stored
    UNION ALL
    SELECT store, listener_id, true FROM stored, erasure_requests WHERE listener_id IS NOT NULL
)
SELECT store, listener_id, bool_or(asked) AS forgotten, count(*) FILTER (NOT asked) AS rows_before,
       if(forgotten, 0, rows_before) AS rows_after
FROM entries
GROUP BY store, listener_id
