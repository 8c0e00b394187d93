-- The snapshot's tables with their times read and their lists flattened. Every query builds on these.
WITH feed_texts AS (
    SELECT listener_id, page_seq, fetched_at, unnest(items) AS item,
           (generate_subscripts(items, 1) - 1)::INTEGER AS pos
    FROM feed_pages
),
refetched_texts AS (
    SELECT listener_id, page_seq, unnest(items) AS item,
           (generate_subscripts(items, 1) - 1)::INTEGER AS pos
    FROM (SELECT DISTINCT * FROM backfill_pages)
),
responses AS (
    SELECT payload_id, listener_id, fetched_at,
           CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_extract(body, '$.items[*]') END AS items,
           coalesce(json_type(body, '$.error') = 'OBJECT', false) AS has_error
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM feed_payloads)
),
response_texts AS (
    SELECT payload_id, listener_id, (size - place)::INTEGER AS row_index,
           item ->> '$.track.name' AS song_name,
           item ->> '$.track.artists[0].name' AS artist_name,
           item ->> '$.played_at' AS played_at
    FROM (
        SELECT *, len(items) AS size, unnest(items) AS item, generate_subscripts(items, 1) AS place
        FROM responses
    )
),
sightings AS (
    SELECT fetched_at, item ->> '$.track.name' AS song_name,
           item ->> '$.track.artists[0].name' AS artist_name,
           nullif(try_cast(regexp_extract(item ->> '$.track.duration_ms', '^\d+$') AS BIGINT), 0) AS duration_ms,
           item ->> '$.track.album.name' AS album_name,
           try_cast(item ->> '$.track.explicit' AS BOOLEAN) AS is_explicit
    FROM (SELECT fetched_at, unnest(items) AS item FROM responses)
),
tracks AS (
    SELECT song_name, artist_name,
           any_value(duration_ms ORDER BY fetched_at DESC, duration_ms DESC) AS duration_ms,
           any_value(album_name ORDER BY fetched_at DESC, album_name DESC) AS album_name,
           any_value(is_explicit ORDER BY fetched_at DESC, is_explicit DESC) AS is_explicit,
           make_timestamp(epoch_us(min(fetched_at))) AS first_seen,
           make_timestamp(epoch_us(max(fetched_at))) AS last_seen
    FROM sightings
    WHERE song_name IS NOT NULL AND artist_name IS NOT NULL
    GROUP BY song_name, artist_name
),
log_texts AS (
    SELECT listener_id, batch_id, fields[1] AS row_index, fields[2] AS song_name,
           fields[3] AS artist_name, fields[4] AS played_at
    FROM (
        SELECT *, list_transform(
            [parts.a, parts.b, parts.c, parts.d],
            lambda part: nullif(if(part[1] = '"', replace(part[2:-2], '""', '"'), part), '')
        ) AS fields
        FROM (
            SELECT *, regexp_extract(
                ',' || csv_line, '^' || repeat(',("(?:[^"]|"")*"|[^",\r\n]*)', 4) || '$', ['a', 'b', 'c', 'd']
            ) AS parts
            FROM play_log
        )
    )
),
instants AS (
    SELECT played_at, try_cast(played_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS play_time
    FROM (
        SELECT played_at FROM play_history
        UNION SELECT item.played_at FROM feed_texts
        UNION SELECT item.played_at FROM refetched_texts
        UNION SELECT played_at FROM response_texts
        UNION SELECT played_at FROM log_texts
    )
    WHERE played_at NOT LIKE '0000%' AND regexp_full_match(
        played_at,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
        || '(Z|[+-]((0\d|1[0-7])(:[0-5]\d)?|18(:00)?))'
    )
),
history AS (
    SELECT * FROM play_history LEFT JOIN instants USING (played_at)
),
history_marks AS (
    SELECT listener_id, max(play_time) AS mark FROM history GROUP BY listener_id
),
plays AS (
    SELECT DISTINCT listener_id, song_name, artist_name, play_time FROM history WHERE play_time IS NOT NULL
),
week_plays AS (
    SELECT * FROM plays WHERE play_time >= DATE '2024-01-30' - 7
),
archive AS (
    SELECT listener_id, song_name, artist_name, make_timestamp(epoch_us(played_at)) AS play_time
    FROM play_archive
),
archived_plays AS (
    SELECT DISTINCT * FROM archive WHERE play_time IS NOT NULL
),
log_records AS (
    SELECT listener_id, batch_id, try_cast(row_index AS BIGINT) AS row_index, song_name, artist_name,
           played_at, play_time
    FROM log_texts JOIN instants USING (played_at)
    WHERE regexp_full_match(log_texts.row_index, '\d{1,18}') AND play_time IS NOT NULL
),
log_marks AS (
    SELECT listener_id, last(play_time ORDER BY batch_id, row_index, play_time) AS log_tail,
           max(play_time) AS log_latest
    FROM log_records GROUP BY listener_id
),
delivered_items AS (
    SELECT listener_id, page_seq, fetched_at, pos, item.track.name AS song_name,
           item.track.artists[1].name AS artist_name, item.played_at AS played_at, play_time,
           list_transform(item.track.artists, lambda artist: artist.name) AS credits
    FROM feed_texts LEFT JOIN instants ON item.played_at = instants.played_at
),
page_items AS (
    SELECT DISTINCT * FROM delivered_items
),
polled_plays AS (
    SELECT DISTINCT listener_id, song_name, artist_name, play_time FROM page_items WHERE play_time IS NOT NULL
),
page_marks AS (
    SELECT listener_id, page_seq, latest, greatest(mark, max(latest) OVER (
        PARTITION BY listener_id ORDER BY page_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS mark
    FROM (
        SELECT listener_id, page_seq, max(play_time) AS latest
        FROM feed_pages LEFT JOIN page_items USING (listener_id, page_seq)
        GROUP BY listener_id, page_seq
    ) LEFT JOIN history_marks USING (listener_id)
),
refetched_items AS (
    SELECT listener_id, page_seq, pos, item.track.name AS song_name,
           item.track.artists[1].name AS artist_name, item.played_at AS played_at, play_time
    FROM refetched_texts LEFT JOIN instants ON item.played_at = instants.played_at
),
credit_links AS (
    SELECT DISTINCT artist, partner
    FROM (SELECT DISTINCT credits FROM page_items), unnest(credits) AS a(artist), unnest(credits) AS b(partner)
    WHERE artist IS NOT NULL AND partner IS NOT NULL
)
