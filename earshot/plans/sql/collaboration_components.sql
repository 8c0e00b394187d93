WITH RECURSIVE reach(artist, component) AS (
    SELECT artist, artist FROM credit_links GROUP BY artist HAVING artist = min(partner)
    UNION
    SELECT partner, component FROM reach JOIN credit_links USING (artist) WHERE partner > component
)
SELECT artist AS artist_name, min(component) AS component,
       count(*) OVER (PARTITION BY min(component)) AS component_size, collaborators
FROM reach
JOIN (SELECT artist, count(*) - 1 AS collaborators FROM credit_links GROUP BY artist) USING (artist)
GROUP BY artist, collaborators
