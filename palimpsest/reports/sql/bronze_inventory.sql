SELECT table_name, series_id, count(*) AS row_count,
    count(DISTINCT (vintage_through, _content_sha256)) AS snapshots,
    count(DISTINCT (vintage_through, _content_sha256)) FILTER (_as_of <> '9999-12-31') AS as_of_snapshots,
    count(DISTINCT vintage_through) AS vintages,
    min(vintage_through) AS oldest_vintage, max(vintage_through) AS newest_vintage,
    count(DISTINCT _run_id) AS runs, max(_ingested_at) AS last_ingested_at
FROM (
    SELECT 'raw_observations' AS table_name, * FROM raw_observations
    UNION ALL BY NAME SELECT 'raw_vintage_dates' AS table_name, * FROM raw_vintage_dates
    UNION ALL BY NAME SELECT 'raw_series' AS table_name, * FROM raw_series
)
GROUP BY table_name, series_id
