WITH polls AS (
    SELECT listener_id, make_timestamp(epoch_us(fetched_at)) AS polled_at, bool_or(items IS NOT NULL) AS ok
    FROM responses GROUP BY ALL
),
ordered AS (
    SELECT *, count(*) FILTER (ok) OVER in_order AS run, lead(polled_at) OVER in_order AS next_at
    FROM polls WINDOW in_order AS (PARTITION BY listener_id ORDER BY polled_at)
)
SELECT listener_id, min(polled_at) AS first_failed_at, max(polled_at) AS last_failed_at, count(*) AS failures,
       last(next_at ORDER BY polled_at) AS recovered_at
FROM ordered
WHERE NOT ok
GROUP BY listener_id, run
HAVING failures >= 3
