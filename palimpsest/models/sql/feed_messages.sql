-- Each feed message once, typed where it is well-formed.
SELECT message_id, series_id, received_at,
    coalesce(try_cast(date AS DATE)::TEXT = date AND len(date) = 10, false)
        AND coalesce(try_cast(realtime_start AS DATE)::TEXT = realtime_start AND len(realtime_start) = 10, false)
        AND regexp_full_match(coalesce(sent, '.'), '\.|[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]{1,2})?') AS well_formed,
    try_cast(date AS DATE) AS observation_date,
    try_cast(realtime_start AS DATE) AS release_date,
    try_cast(nullif(sent, '.') AS DOUBLE) AS value
FROM (SELECT DISTINCT * RENAME (value AS sent) FROM release_feed)
