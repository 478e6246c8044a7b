-- uses: compared_releases
SELECT series_id, observation_date, measure, versions, first_release_date, first_value, first_headline,
    latest_release_date, latest_value, latest_headline, revision
FROM compared_releases
