-- uses: periods_known_to_lookups
SELECT lookup_id, p.observation_date AS latest_period, value, valid_from,
    (known_on - p.observation_date)::INT AS age_days
FROM asof_lookups
LEFT JOIN (SELECT * FROM periods_known_to_lookups WHERE place = 1) p USING (series_id, known_on)
