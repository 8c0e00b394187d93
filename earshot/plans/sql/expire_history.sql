SELECT listener_id, date_trunc('month', play_time)::DATE AS month_start, song_name, artist_name,
       count(*) FILTER (play_time < least(mark, DATE '2024-01-30' - 56)) AS expired_plays,
       count(*) - expired_plays AS kept_plays
FROM plays JOIN history_marks USING (listener_id)
GROUP BY listener_id, month_start, song_name, artist_name
