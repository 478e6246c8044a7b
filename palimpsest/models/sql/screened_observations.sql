-- Raw observation rows with in_newest and bad_column, which is null for a row that can be typed.
SELECT *,
    dense_rank() OVER (PARTITION BY series_id ORDER BY vintage_through DESC, _ingested_at DESC) = 1 AS in_newest,
    CASE
        WHEN NOT coalesce(try_cast(date AS DATE)::TEXT = date AND len(date) = 10, false) THEN 'date'
        WHEN NOT coalesce(try_cast(realtime_start AS DATE)::TEXT = realtime_start AND len(realtime_start) = 10, false)
            THEN 'realtime_start'
        WHEN NOT coalesce(try_cast(realtime_end AS DATE)::TEXT = realtime_end AND len(realtime_end) = 10, false)
            THEN 'realtime_end'
        WHEN NOT regexp_full_match(value, '\.|[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]{1,2})?') THEN 'value'
        WHEN _as_of IS NOT NULL AND NOT coalesce(try_cast(_as_of AS DATE)::TEXT = _as_of AND len(_as_of) = 10, false)
            THEN '_as_of'
    END AS bad_column
FROM raw_observations
