-- uses: observation_versions, current_versions
WITH months AS (
    SELECT series_id,
        last_day(unnest(generate_series(date_trunc('month', min(valid_from)), max(valid_from), INTERVAL 1 MONTH)))
            AS month_end
    FROM observation_versions
    GROUP BY series_id
), known AS (
    SELECT series_id, month_end, observation_date, arg_max_null(value, valid_from) AS value
    FROM months
    JOIN observation_versions USING (series_id)
    WHERE month_end BETWEEN valid_from AND valid_to
    GROUP BY ALL
), newest AS (
    SELECT series_id, month_end, max(observation_date) AS latest_period,
        arg_max(value, observation_date) AS value, count(value) AS known_periods
    FROM months
    LEFT JOIN (SELECT * FROM known WHERE value IS NOT NULL) USING (series_id, month_end)
    GROUP BY ALL
)
SELECT n.series_id, month_end, latest_period, n.value, c.value AS value_now, known_periods
FROM newest n
LEFT JOIN current_versions c ON c.series_id = n.series_id AND c.observation_date = latest_period
