SELECT artist_name, count(*) FILTER (artist_name = credits[1]) AS lead_plays,
       count(*) FILTER (artist_name IS DISTINCT FROM credits[1]) AS guest_plays,
       count(DISTINCT listener_id) AS listeners, rank() OVER (ORDER BY count(*) DESC) AS rank
FROM (
    SELECT DISTINCT listener_id, song_name, credits, play_time, unnest(credits) AS artist_name
    FROM page_items WHERE play_time IS NOT NULL
)
WHERE artist_name IS NOT NULL
GROUP BY artist_name
