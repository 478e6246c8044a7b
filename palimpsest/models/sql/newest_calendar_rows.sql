SELECT *
FROM raw_vintage_dates
WHERE (series_id, (vintage_through, _ingested_at)) IN (
    SELECT (series_id, max((vintage_through, _ingested_at))) FROM raw_vintage_dates GROUP BY series_id
)
