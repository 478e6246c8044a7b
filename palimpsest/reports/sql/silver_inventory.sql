-- uses: observation_versions
WITH series AS (
    SELECT series_id, count(*) AS versions, count(*) - count(value) AS gap_versions,
        count(DISTINCT observation_date) AS observations, count(DISTINCT valid_from) AS release_dates,
        max(version_number) AS most_versions
    FROM observation_versions
    GROUP BY series_id
)
SELECT * FROM series
UNION ALL
SELECT NULL, count(*), count(*) - count(value), count(DISTINCT (series_id, observation_date)),
    count(DISTINCT (series_id, valid_from)), coalesce(max(version_number), 0)
FROM observation_versions
