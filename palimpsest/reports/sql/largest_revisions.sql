-- uses: mature_revisions
SELECT series_id,
    (row_number() OVER (PARTITION BY series_id ORDER BY abs(revision) DESC, observation_date))::INT AS place,
    observation_date, first_release_date, first_headline, latest_headline, revision
FROM mature_revisions
WHERE abs(revision) > 1e-9
QUALIFY place <= 5
