SELECT as_of, row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, song_name)::INTEGER AS rank,
       song_name, count(*) AS total, count(DISTINCT listener_id) AS listeners
FROM (SELECT DISTINCT play_time::DATE AS as_of FROM plays)
JOIN plays ON play_time::DATE BETWEEN as_of - 7 AND as_of
WHERE song_name IS NOT NULL
GROUP BY as_of, song_name
QUALIFY rank <= 5
