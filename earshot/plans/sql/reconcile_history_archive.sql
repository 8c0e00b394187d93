SELECT listener_id, play_time::DATE AS play_date, count(*) FILTER (side = 'both') AS in_both,
       count(*) FILTER (side = 'history') AS history_only, count(*) FILTER (side = 'archive') AS archive_only
FROM (
    SELECT *, 'both' AS side FROM (FROM plays INTERSECT FROM archived_plays)
    UNION ALL SELECT *, 'history' FROM (FROM plays EXCEPT FROM archived_plays)
    UNION ALL SELECT *, 'archive' FROM (FROM archived_plays EXCEPT FROM plays)
)
WHERE listener_id IN (SELECT listener_id FROM plays INTERSECT SELECT listener_id FROM archived_plays)
GROUP BY ALL
HAVING history_only + archive_only > 0
