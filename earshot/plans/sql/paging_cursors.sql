SELECT listener_id, page_seq,
       CASE WHEN regexp_matches(played_at, '^\d{4}-\d\d-\d\d') AND played_at NOT LIKE '0000%'
            THEN try_cast(played_at[:10] AS DATE) END AS last_date,
       last_date = DATE '2024-01-30' AS needs_older,
       epoch(date_trunc('second', play_time))::BIGINT AS before_cursor
FROM (SELECT DISTINCT listener_id, page_seq, items[-1].played_at AS played_at FROM backfill_pages)
LEFT JOIN instants USING (played_at)
