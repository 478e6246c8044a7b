-- uses: observation_versions, rebasing_events
SELECT *, value * factor AS rebased_value
FROM (
    SELECT series_id, observation_date, valid_from, value,
        count(*) FILTER (release_date > valid_from) AS later_rebasings,
        product(if(release_date > valid_from, factor, 1)) AS factor
    FROM observation_versions
    JOIN rebasing_events USING (series_id)
    GROUP BY series_id, observation_date, valid_from, value
)
