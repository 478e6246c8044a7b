WITH described AS (
    SELECT DISTINCT ON (series_id) *, observation_start AS first_day, observation_end AS last_day
    FROM raw_series
    ORDER BY series_id, vintage_through DESC, _ingested_at DESC, _content_sha256 DESC
), listed AS (
    SELECT * FROM series_measures
    QUALIFY row_number() OVER (
        PARTITION BY series_id ORDER BY measure NULLS LAST, label NULLS LAST, revision_units NULLS LAST
    ) = 1
)
SELECT described.series_id, title, frequency_short AS frequency, units,
    seasonal_adjustment_short AS seasonal_adjustment,
    CASE WHEN coalesce(try_cast(first_day AS DATE)::TEXT = first_day AND len(first_day) = 10, false)
        THEN first_day::DATE END AS observation_start,
    CASE WHEN coalesce(try_cast(last_day AS DATE)::TEXT = last_day AND len(last_day) = 10, false)
        THEN last_day::DATE END AS observation_end,
    listed.series_id IS NOT NULL AS has_measure, label, measure, revision_units
FROM described
LEFT JOIN listed ON listed.series_id = described.series_id
