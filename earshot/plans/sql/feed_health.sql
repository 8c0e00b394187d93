SELECT time_bucket(INTERVAL 3 HOURS, make_timestamp(epoch_us(fetched_at))) AS slot_start,
       CASE WHEN len(items) > 0 THEN 'page' WHEN len(items) = 0 THEN 'empty'
            WHEN has_error THEN 'error' ELSE 'malformed' END AS outcome,
       count(*) AS responses, count(DISTINCT listener_id) AS listeners,
       coalesce(sum(len(items)), 0)::BIGINT AS item_count
FROM responses
GROUP BY ALL
