WITH tracks AS (
    SELECT song_name, artist_name, count(*) AS total,
           trim(regexp_replace(lower(nfc_normalize(song_name)), '[ \t\n\r]+', ' ', 'g'), ' ') AS song_key,
           trim(regexp_replace(lower(nfc_normalize(artist_name)), '[ \t\n\r]+', ' ', 'g'), ' ') AS artist_key
    FROM plays GROUP BY song_name, artist_name
)
SELECT song_key, artist_key, song_name, artist_name, (sum(total) OVER track)::BIGINT AS plays,
       count(*) OVER track AS spellings
FROM tracks
WHERE song_key <> '' AND artist_key <> ''
WINDOW track AS (PARTITION BY song_key, artist_key)
QUALIFY row_number() OVER (track ORDER BY total DESC, song_name, artist_name) = 1
