-- uses: observation_versions, current_versions
WITH published AS (
    SELECT series_id, observation_date,
        list(valid_from ORDER BY valid_from) AS days, list(value ORDER BY valid_from) AS figures
    FROM observation_versions
    WHERE value IS NOT NULL
    GROUP BY series_id, observation_date
)
SELECT series_id, observation_date, len(days) AS estimates,
    days[1] AS first_date, figures[1] AS first_value, days[2] AS second_date, figures[2] AS second_value,
    days[3] AS third_date, figures[3] AS third_value, value AS value_now
FROM published
LEFT JOIN current_versions USING (series_id, observation_date)
