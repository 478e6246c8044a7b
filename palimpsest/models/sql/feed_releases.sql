-- uses: feed_messages
SELECT * FROM feed_messages
WHERE well_formed
QUALIFY message_id = max(message_id) OVER (PARTITION BY series_id, observation_date, release_date)
