WITH writes (table_name, last_ingested_at) AS (
    SELECT 'raw_observations', max(_ingested_at) FROM raw_observations
    UNION ALL SELECT 'raw_vintage_dates', max(_ingested_at) FROM raw_vintage_dates
    UNION ALL SELECT 'raw_series', max(_ingested_at) FROM raw_series
), checks AS (
    SELECT table_name,
        unnest(['2026-09-21 00:00:00+00', '2026-10-01 00:00:00+00', '2026-11-02 00:00:00+00'])::TIMESTAMPTZ
            AS checked_at,
        last_ingested_at
    FROM writes
)
SELECT *, (epoch_us(checked_at) - epoch_us(last_ingested_at)) / 86400e6 AS age_days,
    CASE WHEN age_days IS NULL OR age_days > 35 THEN 'error' WHEN age_days > 10 THEN 'warn' ELSE 'pass' END AS status
FROM checks
