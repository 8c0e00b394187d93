SELECT CASE grouping(month_start, artist_name, song_name)
           WHEN 0 THEN 'song' WHEN 1 THEN 'artist' WHEN 3 THEN 'month' ELSE 'all' END AS level,
       month_start, artist_name, song_name, count(*) AS plays, count(DISTINCT listener_id) AS listeners
FROM (SELECT *, date_trunc('month', play_time)::DATE AS month_start FROM plays)
GROUP BY ROLLUP (month_start, artist_name, song_name)
HAVING count(*) > 0
