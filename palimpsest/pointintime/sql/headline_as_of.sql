-- uses: compared_releases, as_of_view
SELECT r.series_id, r.observation_date, measure, v.value, p.value AS prior_value,
    CASE
        WHEN measure = 'value' THEN v.value
        WHEN measure = 'change' THEN v.value - p.value
        WHEN measure = 'percent_change' AND p.value <> 0 THEN 100 * (v.value / p.value - 1)
    END AS headline,
    CASE WHEN measure = 'percent_change' AND headline IS NOT NULL
        THEN 100 * (pow(v.value / p.value, MAP {'W': 52, 'M': 12, 'Q': 4}[frequency]) - 1)
    END AS annualized,
    latest_headline AS headline_now
FROM compared_releases r
JOIN as_of_view v ON v.series_id = r.series_id AND v.observation_date = r.observation_date
LEFT JOIN as_of_view p ON p.series_id = r.series_id AND p.observation_date = r.prior_period
