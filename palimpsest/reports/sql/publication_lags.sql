-- uses: observation_versions, successive_estimates
SELECT series_id, year(observation_date)::INT AS period_year, count(*) AS observations,
    min(days)::INT AS min_lag, median(days)::DOUBLE AS median_lag, max(days)::INT AS max_lag
FROM (SELECT *, first_date - observation_date AS days FROM successive_estimates) e
WHERE first_date <> (SELECT min(valid_from) FROM observation_versions v WHERE v.series_id = e.series_id)
GROUP BY ALL
