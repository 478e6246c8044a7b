-- uses: mature_revisions, series_catalog
SELECT series_id, label, c.measure, revision_units, count(*) AS observations,
    min(first_release_date) AS earliest_first_release, max(first_release_date) AS latest_first_release,
    count(*) FILTER (abs(revision) > 1e-9) / count(*) AS share_revised,
    count(*) FILTER (first_headline * latest_headline < 0) / count(*) AS share_sign_flipped,
    favg(abs(revision)) AS mean_abs_revision, quantile_cont(abs(revision), 0.5) AS median_abs_revision,
    favg(revision) AS mean_revision,
    first(observation_date ORDER BY abs(revision) DESC, observation_date) AS largest_revision_date,
    first(revision ORDER BY abs(revision) DESC, observation_date) AS largest_revision,
    sum(versions) / count(*) AS mean_versions
FROM mature_revisions
JOIN series_catalog c USING (series_id)
GROUP BY series_id, label, c.measure, revision_units
