-- uses: feed_messages
SELECT received_day, count(*) AS messages, count(DISTINCT series_id) AS series_count,
    count(*) FILTER (NOT well_formed) AS malformed,
    count(*) FILTER (well_formed AND received_day > release_date + 1) AS late,
    count(*) FILTER (well_formed AND value IS NULL) AS gaps
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_day FROM feed_messages)
GROUP BY received_day
