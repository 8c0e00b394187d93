WITH counted AS (
    SELECT *,
           count(artist_name) OVER (PARTITION BY listener_id, play_year, artist_name) AS artist_plays,
           count(song_name) OVER (PARTITION BY listener_id, play_year, song_name) AS song_plays,
           count(*) OVER (PARTITION BY listener_id, play_date) AS day_plays
    FROM (SELECT *, year(play_time)::INTEGER AS play_year, play_time::DATE AS play_date FROM plays)
)
SELECT listener_id, play_year, count(*) AS plays, count(DISTINCT play_date)::INTEGER AS active_days,
       count(DISTINCT artist_name) AS artists,
       first(artist_name ORDER BY artist_plays DESC, artist_name) AS top_artist,
       first(song_name ORDER BY song_plays DESC, song_name) AS top_song,
       nullif(max(artist_plays), 0) / count(*) AS top_artist_share,
       first(play_date ORDER BY day_plays DESC, play_date) AS busiest_day
FROM counted
GROUP BY listener_id, play_year
