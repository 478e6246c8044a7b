-- uses: compared_releases
SELECT series_id, observation_date, first_value, latest_value,
    100 * (latest_value / first_value - 1) AS level_change_percent,
    100 * (latest_prior / first_prior - 1) AS prior_change_percent, revision
FROM compared_releases
WHERE measure = 'percent_change' AND revision IS NOT NULL AND first_value <> 0
