-- uses: series_revision_summary
SELECT measure, count(*) AS series_count, sum(observations)::BIGINT AS mature_observations,
    count(*) FILTER (share_revised = 1) AS fully_revised_series,
    count(*) FILTER (share_revised = 0) AS never_revised_series,
    first(series_id ORDER BY mean_versions DESC, series_id) AS most_versions_series,
    max(mean_versions) AS most_mean_versions,
    first(series_id ORDER BY mean_versions, series_id) AS fewest_versions_series,
    min(mean_versions) AS fewest_mean_versions
FROM series_revision_summary
GROUP BY measure
