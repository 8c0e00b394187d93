WITH RECURSIVE names AS (
    SELECT artist_name, count(*) AS uses, trim(lower(nfc_normalize(artist_name)), ' ') AS spelling
    FROM play_history WHERE artist_name IS NOT NULL GROUP BY artist_name
),
-- Two spellings are at most one edit apart if they agree around a hole of no or one character.
holes AS (
    SELECT spelling, spelling[:place] AS head, spelling[place + 1 + width:] AS tail
    FROM names, unnest(range(length(spelling) + 1)) AS places(place), unnest([0, 1]) AS widths(width)
    WHERE length(spelling) >= 8
),
links AS (
    SELECT DISTINCT a.spelling, b.spelling AS other FROM holes AS a JOIN holes AS b USING (head, tail)
),
reach(name, spelling) AS (
    SELECT artist_name, spelling FROM names
    UNION
    SELECT name, other FROM reach JOIN links USING (spelling)
)
SELECT name AS artist_name, first(names.artist_name ORDER BY uses DESC, names.artist_name) AS canonical_name,
       count(*) AS cluster_size
FROM reach JOIN names USING (spelling)
GROUP BY name
