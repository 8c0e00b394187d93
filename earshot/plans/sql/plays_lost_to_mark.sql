SELECT listener_id, song_name, artist_name, play_time, mark,
       make_timestamp(epoch_us(min(fetched_at))) AS first_fetched_at
FROM page_items
JOIN history_marks USING (listener_id)
ANTI JOIN plays USING (listener_id, play_time)
WHERE play_time <= mark
GROUP BY ALL
