-- uses: typed_observations
SELECT * EXCLUDE (in_newest, speaks_through) FROM typed_observations
