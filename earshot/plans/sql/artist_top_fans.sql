SELECT artist_name, listener_id, count(*) AS plays, rank() OVER (artist ORDER BY count(*) DESC) AS rank,
       count(*) OVER artist AS audience, count(*) / sum(count(*)) OVER artist AS share
FROM plays
WHERE artist_name IS NOT NULL
GROUP BY artist_name, listener_id
WINDOW artist AS (PARTITION BY artist_name)
QUALIFY rank <= ceil(audience / 100)
