-- uses: periods_known_to_lookups
SELECT lookup_id, count(value) AS periods, min(p.observation_date) AS oldest_period,
    favg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
    arg_min(value, place) - arg_max(value, place) AS net_change
FROM asof_lookups
LEFT JOIN (SELECT * FROM periods_known_to_lookups WHERE place <= 12) p USING (series_id, known_on)
GROUP BY lookup_id
