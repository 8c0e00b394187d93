WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY artist_name) AS size
    FROM (SELECT DISTINCT artist_name, listener_id FROM plays WHERE artist_name IS NOT NULL)
),
pairs AS (
    SELECT own.artist_name, other.artist_name AS similar_artist, count(*) AS shared_listeners,
           count(*) / (own.size + other.size - count(*)) AS similarity
    FROM audiences AS own JOIN audiences AS other USING (listener_id)
    WHERE own.artist_name <> other.artist_name
    GROUP BY own.artist_name, other.artist_name, own.size, other.size
    HAVING count(*) >= 3
)
SELECT artist_name,
       row_number() OVER (PARTITION BY artist_name ORDER BY similarity DESC, similar_artist)::INTEGER AS rank,
       similar_artist, shared_listeners, similarity
FROM pairs
QUALIFY rank <= 5
