SELECT series_id, max(vintage_through) AS data_version,
    max(_ingested_at) FILTER (coalesce(_as_of, '9999-12-31') = '9999-12-31') AS last_full_pull_at,
    CASE
        WHEN last_full_pull_at >= TIMESTAMPTZ '2026-09-11 00:00:00+00' THEN 'pass'
        WHEN last_full_pull_at >= TIMESTAMPTZ '2026-08-17 00:00:00+00' THEN 'warn'
        ELSE 'error'
    END AS status
FROM raw_observations
GROUP BY series_id
