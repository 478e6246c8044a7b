-- uses: observation_versions
SELECT series_id, observation_date, count(*) AS versions,
    list(valid_from ORDER BY valid_from) AS starts, list(valid_to ORDER BY valid_from) AS ends,
    list(value ORDER BY valid_from) AS published_values, min(value) AS lowest_value, max(value) AS highest_value
FROM observation_versions
GROUP BY series_id, observation_date
