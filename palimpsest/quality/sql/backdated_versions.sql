-- uses: typed_observations, observation_versions
WITH older AS (
    SELECT * FROM typed_observations WHERE NOT in_newest
), snapshots AS (
    SELECT series_id, snapshot_vintage_through, snapshot_sha256, min(speaks_through) AS day
    FROM older
    GROUP BY ALL
), expected AS (
    SELECT s.*, observation_date, valid_from, value
    FROM snapshots s
    JOIN observation_versions v ON v.series_id = s.series_id AND valid_from <= day
)
SELECT series_id, observation_date, valid_from, value, count(*) AS snapshots_missing, max(day) AS last_missed_on
FROM expected
ANTI JOIN older USING (series_id, snapshot_vintage_through, snapshot_sha256, observation_date, valid_from)
GROUP BY ALL
