WITH RECURSIVE found AS (
    SELECT payload_id, fetched_at, '$' AS path, body::JSON AS value
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM feed_payloads)
    WHERE json_type(body) = 'OBJECT'
    UNION ALL
    SELECT payload_id, fetched_at, path || coalesce('.' || name, '[]'), coalesce(member, 'null'::JSON)
    FROM (
        SELECT *, unnest(json_keys(value)) AS name,
               unnest(json_extract(value, '$.*') || json_extract(value, '$[*]')) AS member
        FROM found
    )
)
SELECT path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(value))
            ELSE 'number' END AS json_type,
       count(*) AS occurrences, count(DISTINCT payload_id) AS responses,
       make_timestamp(epoch_us(min(fetched_at))) AS first_seen,
       make_timestamp(epoch_us(max(fetched_at))) AS last_seen
FROM found
GROUP BY ALL
