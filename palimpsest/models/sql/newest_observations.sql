-- uses: typed_observations
SELECT series_id, snapshot_vintage_through, snapshot_sha256, observation_date, value, valid_from, valid_to
FROM typed_observations
WHERE in_newest
