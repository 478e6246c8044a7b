-- uses: newest_observations
WITH settled AS (
    SELECT * FROM newest_observations
    QUALIFY row_number() OVER (
        PARTITION BY series_id, observation_date, valid_from
        ORDER BY valid_to DESC, value DESC NULLS LAST, snapshot_sha256 DESC
    ) = 1
)
SELECT series_id, observation_date, count(*) OVER so_far AS version_number,
    value, lag(value) OVER so_far AS previous_value,
    valid_from, valid_to, valid_to = DATE '9999-12-31' AS is_current, snapshot_vintage_through, snapshot_sha256
FROM settled
WINDOW so_far AS (PARTITION BY series_id, observation_date ORDER BY valid_from)
