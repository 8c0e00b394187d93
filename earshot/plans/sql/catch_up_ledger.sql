SELECT listener_id, page_seq, mark AS mark_before, count(pos)::INTEGER AS offered,
       (count(pos) - count(play_time))::INTEGER AS unreadable,
       (count(*) FILTER (play_time > coalesce(mark, '-infinity')))::INTEGER AS appended,
       (count(*) FILTER (play_time <= mark))::INTEGER AS dropped,
       greatest(mark, latest) AS mark_after
FROM page_marks LEFT JOIN page_items USING (listener_id, page_seq)
GROUP BY listener_id, page_seq, mark, latest
