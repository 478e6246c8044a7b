-- uses: observation_versions
SELECT series_id, valid_from AS release_date, count(*) AS new_versions,
    count(*) FILTER (version_number = 1) AS first_releases, count(*) FILTER (version_number > 1) AS revisions,
    count(previous_value) FILTER (value IS NULL) AS withdrawals,
    min(observation_date) AS oldest_period, max(observation_date) AS newest_period,
    max(abs(value - previous_value)) AS largest_step,
    (valid_from - lag(valid_from) OVER (PARTITION BY series_id ORDER BY valid_from))::INT AS days_since_previous
FROM observation_versions
GROUP BY series_id, valid_from
