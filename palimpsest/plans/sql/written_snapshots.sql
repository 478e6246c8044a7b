-- uses: pull_snapshots
WITH held (dataset, series_id, vintage_through, digest) AS (
    SELECT 'observations', series_id, vintage_through, _content_sha256 FROM raw_observations
    UNION SELECT 'vintage_dates', series_id, vintage_through, _content_sha256 FROM raw_vintage_dates
    UNION SELECT 'series', series_id, vintage_through, _content_sha256 FROM raw_series
)
SELECT * FROM pull_snapshots
ANTI JOIN held USING (dataset, series_id, vintage_through, digest)
QUALIFY pull_id = min(pull_id) OVER (PARTITION BY dataset, series_id, vintage_through, digest)
