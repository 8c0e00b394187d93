WITH charts AS (
    SELECT week_start, song_name, artist_name, count(*) AS total,
           row_number() OVER (
               PARTITION BY week_start ORDER BY count(*) DESC, song_name, artist_name
           )::INTEGER AS rank
    FROM (SELECT *, date_trunc('week', play_time)::DATE AS week_start FROM plays)
    WHERE song_name IS NOT NULL AND artist_name IS NOT NULL
    GROUP BY week_start, song_name, artist_name
    QUALIFY rank <= 100
)
SELECT this.week_start, this.rank, song_name, artist_name, this.total,
       min(past.rank) FILTER (past.week_start = this.week_start - 7) AS previous_rank,
       min(past.rank) AS peak_rank, count(*)::INTEGER AS weeks_on_chart,
       CASE WHEN weeks_on_chart = 1 THEN 'new' WHEN previous_rank IS NULL THEN 'returning'
            WHEN this.rank < previous_rank THEN 'up' WHEN this.rank > previous_rank THEN 'down'
            ELSE 'same' END AS status
FROM charts AS this JOIN charts AS past USING (song_name, artist_name)
WHERE past.week_start <= this.week_start
GROUP BY this.week_start, this.rank, song_name, artist_name, this.total
