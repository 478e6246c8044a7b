-- uses: observation_versions, current_versions, series_catalog
WITH observed AS (
    SELECT series_id, observation_date, count(*) AS versions,
        min({'day': valid_from, 'value': value}) FILTER (value IS NOT NULL) AS debut
    FROM observation_versions
    GROUP BY series_id, observation_date
), tracked AS (
    SELECT series_id, observation_date, measure, frequency, versions,
        debut.day AS first_release_date, debut.value AS first_value,
        (observation_date - MAP {'W': INTERVAL 1 WEEK, 'M': INTERVAL 1 MONTH, 'Q': INTERVAL 1 QUARTER}[frequency])::DATE
            AS prior_period
    FROM observed
    JOIN series_catalog USING (series_id)
    WHERE has_measure
), readings AS (
    SELECT t.*, c.valid_from AS latest_release_date, c.value AS latest_value,
        (
            SELECT arg_max_null(v.value, v.valid_from) FROM observation_versions v
            WHERE v.series_id = t.series_id AND v.observation_date = t.prior_period
                AND t.first_release_date BETWEEN v.valid_from AND v.valid_to
        ) AS first_prior,
        (
            SELECT v.value FROM current_versions v
            WHERE v.series_id = t.series_id AND v.observation_date = t.prior_period
        ) AS latest_prior
    FROM tracked t
    LEFT JOIN current_versions c USING (series_id, observation_date)
)
SELECT *,
    CASE
        WHEN measure = 'value' THEN first_value
        WHEN measure = 'change' THEN first_value - first_prior
        WHEN measure = 'percent_change' AND first_prior <> 0 THEN 100 * (first_value / first_prior - 1)
    END AS first_headline,
    CASE
        WHEN measure = 'value' THEN latest_value
        WHEN measure = 'change' THEN latest_value - latest_prior
        WHEN measure = 'percent_change' AND latest_prior <> 0 THEN 100 * (latest_value / latest_prior - 1)
    END AS latest_headline,
    latest_headline - first_headline AS revision
FROM readings
