WITH daily AS (
    SELECT play_time::DATE AS play_date, song_name, artist_name, count(*) AS plays,
           count(DISTINCT listener_id) AS listeners
    FROM plays GROUP BY ALL
)
SELECT this.play_date, song_name, artist_name, this.plays, this.listeners,
       (sum(past.plays) - this.plays)::BIGINT AS prior_plays
FROM daily AS this JOIN daily AS past USING (song_name, artist_name)
WHERE past.play_date BETWEEN this.play_date - 14 AND this.play_date
  AND this.play_date >= (SELECT min(play_date) + 14 FROM daily)
GROUP BY this.play_date, song_name, artist_name, this.plays, this.listeners
HAVING this.plays >= 5 AND 14 * this.plays >= 3 * prior_plays
