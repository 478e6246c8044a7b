SELECT series_id, vintage_through, count(*) AS row_count, count(DISTINCT _content_sha256) AS snapshots,
    count(*) - count(_as_of) AS legacy_rows, min(coalesce(_as_of, '9999-12-31')) AS earliest_as_of
FROM raw_observations
GROUP BY series_id, vintage_through
