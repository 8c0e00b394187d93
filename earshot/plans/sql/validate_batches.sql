WITH keys AS (
    SELECT listener_id, page_seq, count(*) AS uses FROM page_items GROUP BY listener_id, page_seq, played_at
)
SELECT listener_id, page_seq, coalesce(sum(uses), 0)::INTEGER AS item_count,
       (count(*) FILTER (uses > 1))::INTEGER AS duplicate_keys,
       CASE WHEN item_count = 0 THEN 'empty' WHEN duplicate_keys > 0 THEN 'duplicate_key' ELSE 'ok' END AS status
FROM (SELECT DISTINCT listener_id, page_seq FROM feed_pages) LEFT JOIN keys USING (listener_id, page_seq)
GROUP BY listener_id, page_seq
