-- uses: screened_observations
SELECT series_id,
    vintage_through AS snapshot_vintage_through,
    try_cast(coalesce(_as_of, '9999-12-31') AS DATE) AS snapshot_as_of,
    _content_sha256 AS snapshot_sha256,
    _ingested_at AS snapshot_ingested_at,
    try_cast(date AS DATE) AS observation_date,
    try_cast(nullif(value, '.') AS DOUBLE) AS value,
    try_cast(realtime_start AS DATE) AS valid_from,
    try_cast(realtime_end AS DATE) AS valid_to,
    in_newest,
    coalesce(nullif(snapshot_as_of, DATE '9999-12-31'), vintage_through) AS speaks_through
FROM screened_observations
WHERE bad_column IS NULL
