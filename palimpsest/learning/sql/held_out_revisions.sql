-- uses: mature_revisions
-- The rows on which the revision models are tested.
WITH scales AS (
    SELECT series_id, sqrt(favg(revision * revision)) AS scale
    FROM mature_revisions
    WHERE first_release_date < DATE '2022-01-01'
    GROUP BY series_id
    HAVING count(*) >= 12 AND scale > 1e-9
)
SELECT series_id, observation_date, revision, scale, first_headline, first_headline * latest_headline < 0 AS flipped
FROM mature_revisions
JOIN scales USING (series_id)
WHERE first_release_date >= DATE '2022-01-01'
