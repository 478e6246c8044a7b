-- uses: feed_messages, observation_versions
WITH compared AS (
    SELECT message_id, series_id, observation_date, release_date, m.value AS feed_value,
        max(struct_pack(valid_from, v.value)) FILTER (release_date BETWEEN valid_from AND valid_to) AS known
    FROM feed_messages m
    LEFT JOIN observation_versions v USING (series_id, observation_date)
    WHERE well_formed
        AND release_date <= (SELECT max(valid_from) FROM observation_versions s WHERE s.series_id = m.series_id)
    GROUP BY ALL
)
SELECT * EXCLUDE (known), known.value AS stored_value,
    if(known IS NULL, 'not in history', 'value changed after the fact') AS problem
FROM compared
WHERE known IS NULL OR known.value IS DISTINCT FROM feed_value
