-- The counts that the archive's sketches estimate.
SELECT coalesce(month, 'all') AS vintage_month, count(*) AS row_count, count(DISTINCT series_id) AS series,
    count(DISTINCT (series_id, date)) AS observations, count(DISTINCT (series_id, date, realtime_start)) AS versions
FROM (SELECT *, strftime(vintage_through, '%Y-%m') AS month FROM raw_observations)
GROUP BY ROLLUP (month)
