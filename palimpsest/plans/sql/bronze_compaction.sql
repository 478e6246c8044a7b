-- uses: screened_observations
SELECT series_id, date, realtime_start, realtime_end, value, count(*) AS occurrences,
    count(DISTINCT (vintage_through, _content_sha256)) AS snapshots,
    min(vintage_through) AS first_vintage, max(vintage_through) AS last_vintage, bool_or(in_newest) AS in_newest
FROM screened_observations
GROUP BY series_id, date, realtime_start, realtime_end, value
