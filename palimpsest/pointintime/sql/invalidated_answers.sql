-- uses: typed_observations, as_of_lookups
WITH older AS (
    SELECT * FROM typed_observations WHERE NOT in_newest
), snapshots AS (
    SELECT series_id, snapshot_vintage_through, snapshot_sha256, min(speaks_through) AS day FROM older GROUP BY ALL
), answers AS (
    SELECT lookup_id, backtest_id, q.series_id, s.snapshot_vintage_through, s.snapshot_sha256, o.value AS value_then
    FROM asof_lookups q
    JOIN snapshots s ON s.series_id = q.series_id AND q.observation_date IS NOT NULL AND known_on <= day
    LEFT JOIN older o ON o.series_id = s.series_id AND o.snapshot_vintage_through = s.snapshot_vintage_through
        AND o.snapshot_sha256 = s.snapshot_sha256 AND o.observation_date = q.observation_date
        AND known_on BETWEEN valid_from AND valid_to
    QUALIFY row_number() OVER (
        PARTITION BY lookup_id, s.snapshot_vintage_through, s.snapshot_sha256
        ORDER BY valid_from DESC, valid_to DESC, value DESC NULLS LAST) = 1
), compared AS (
    SELECT answers.*, value AS value_now, count(*) OVER (PARTITION BY lookup_id) AS snapshots_asked
    FROM answers JOIN as_of_lookups USING (lookup_id)
)
SELECT lookup_id, backtest_id, series_id, value_then, value_now, snapshot_sha256, snapshots_asked,
    count(*) OVER (PARTITION BY lookup_id) AS snapshots_differing
FROM compared
WHERE value_then IS DISTINCT FROM value_now
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY snapshot_vintage_through DESC, snapshot_sha256 DESC) = 1
