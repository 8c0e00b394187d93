WITH contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY listener_id, date_trunc('week', play_time)) AS basket, artist_name
    FROM plays WHERE artist_name IS NOT NULL
),
totals AS (
    SELECT max(basket) AS total, greatest(ceil(max(basket) / 100), 10) AS threshold FROM contents
),
singles AS (
    SELECT basket, [artist_name] AS artists, count(*) OVER (PARTITION BY artist_name) AS baskets
    FROM contents QUALIFY baskets >= (SELECT threshold FROM totals)
),
pairs AS (
    SELECT *, count(*) OVER (PARTITION BY artists) AS baskets
    FROM (
        SELECT basket, a.artists || b.artists AS artists
        FROM singles AS a JOIN singles AS b USING (basket) WHERE a.artists[-1] < b.artists[1]
    )
    QUALIFY baskets >= (SELECT threshold FROM totals)
),
triples AS (
    SELECT a.artists || b.artists AS artists, count(*) AS baskets
    FROM pairs AS a JOIN singles AS b USING (basket) WHERE a.artists[-1] < b.artists[1]
    GROUP BY 1 HAVING count(*) >= (SELECT threshold FROM totals)
),
frequent AS (
    SELECT artists, baskets FROM singles UNION SELECT artists, baskets FROM pairs UNION FROM triples
),
rules AS (
    SELECT baskets, consequent, list_filter(artists, lambda name: name <> consequent) AS others
    FROM frequent, unnest(artists) AS member(consequent)
)
SELECT others[1] AS artist_a, others[2] AS artist_b, consequent, rules.baskets,
       rules.baskets / given.baskets AS confidence,
       rules.baskets / given.baskets / (implied.baskets / (SELECT total FROM totals)) AS lift
FROM rules
JOIN frequent AS given ON given.artists = others
JOIN frequent AS implied ON implied.artists = [consequent]
WHERE rules.baskets / given.baskets >= 0.5
