-- uses: feed_releases
WITH stories AS (
    SELECT series_id, observation_date, list(value ORDER BY release_date) AS figures,
        min(release_date) FILTER (value IS NOT NULL) AS first_release_date, max(release_date) AS latest_release_date
    FROM feed_releases
    GROUP BY series_id, observation_date
)
SELECT series_id, observation_date, len(figures) AS releases,
    first_release_date, [figure FOR figure IN figures IF figure IS NOT NULL][1] AS first_value,
    latest_release_date, figures[-1] AS latest_value,
    len([n FOR n IN range(1, len(figures)) IF figures[n] IS DISTINCT FROM figures[n + 1]]) AS changes
FROM stories
