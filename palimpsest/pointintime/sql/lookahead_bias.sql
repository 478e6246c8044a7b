-- uses: as_of_lookups, current_versions
SELECT backtest_id, count(*) AS lookups,
    count(*) FILTER (a.value IS NOT NULL AND c.value IS NOT NULL) AS comparable,
    count(*) FILTER (abs(c.value - a.value) > 1e-9) AS revised,
    count(*) FILTER (known_on IS NOT NULL AND a.value IS NULL AND c.value IS NOT NULL) AS leaked,
    count(*) FILTER (a.value IS NOT NULL AND c.value IS NULL) AS vanished,
    favg(100 * abs(c.value - a.value) / abs(a.value)) FILTER (a.value <> 0) AS mean_abs_percent_gap
FROM asof_lookups
JOIN as_of_lookups a USING (lookup_id)
LEFT JOIN current_versions c USING (series_id, observation_date)
GROUP BY backtest_id
