WITH fields AS (
    SELECT series_id, vintage_through, _ingested_at, _content_sha256,
        unnest(['title', 'frequency_short', 'units', 'seasonal_adjustment_short']) AS field,
        unnest([title, frequency_short, units, seasonal_adjustment_short]) AS new_value
    FROM raw_series
    WHERE coalesce(_as_of, '9999-12-31') = '9999-12-31'
)
SELECT series_id, vintage_through, _content_sha256 AS snapshot_sha256, field,
    lag(new_value) OVER pulled AS old_value, new_value
FROM fields
WINDOW pulled AS (PARTITION BY series_id, field ORDER BY vintage_through, _ingested_at, _content_sha256)
QUALIFY row_number() OVER pulled > 1 AND old_value IS DISTINCT FROM new_value
