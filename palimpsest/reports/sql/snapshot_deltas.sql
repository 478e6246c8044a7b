-- uses: typed_snapshots
WITH kept AS (
    SELECT *, dense_rank() OVER (PARTITION BY series_id ORDER BY snapshot_vintage_through, snapshot_ingested_at) AS pull
    FROM typed_snapshots
    WHERE snapshot_as_of = DATE '9999-12-31'
    QUALIFY row_number() OVER (
        PARTITION BY series_id, snapshot_vintage_through, snapshot_ingested_at, observation_date, valid_from
        ORDER BY valid_to DESC, value DESC NULLS LAST
    ) = 1
), differences AS (
    SELECT series_id, pull,
        max(later.snapshot_vintage_through) AS vintage_through, max(later.snapshot_ingested_at) AS ingested_at,
        max(earlier.snapshot_vintage_through) AS previous_vintage,
        count(*) FILTER (earlier.valid_to IS NULL) AS added, count(*) FILTER (later.valid_to IS NULL) AS removed,
        count(*) FILTER (earlier.valid_to <> later.valid_to) AS end_changed,
        count(later.valid_to - earlier.valid_to) FILTER (earlier.value IS DISTINCT FROM later.value) AS value_changed
    FROM kept later
    FULL JOIN (SELECT * REPLACE (pull + 1 AS pull) FROM kept) earlier
        USING (series_id, pull, observation_date, valid_from)
    GROUP BY series_id, pull
)
SELECT * EXCLUDE (pull) FROM differences WHERE vintage_through IS NOT NULL AND previous_vintage IS NOT NULL
