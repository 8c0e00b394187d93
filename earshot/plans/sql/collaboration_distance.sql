WITH RECURSIVE reached(artist, hops, via) USING KEY (artist) AS (
    (SELECT artist, 0, NULL::VARCHAR FROM credit_links GROUP BY artist ORDER BY count(*) DESC, artist LIMIT 1)
    UNION ALL
    SELECT partner, min(hops) + 1, min(artist)
    FROM reached JOIN credit_links USING (artist)
    WHERE partner NOT IN (SELECT artist FROM recurring.reached)
    GROUP BY partner
)
SELECT artist AS artist_name, hops, via
FROM (SELECT DISTINCT artist FROM credit_links) LEFT JOIN reached USING (artist)
