-- uses: compared_releases, series_catalog
WITH RECURSIVE members AS (
    SELECT series_id, list_name, frequency FROM series_lists JOIN series_catalog USING (series_id)
), pairs AS (
    SELECT DISTINCT a.series_id AS one, b.series_id AS other
    FROM members a
    JOIN members b USING (list_name, frequency)
    WHERE a.series_id <> b.series_id
), linked AS MATERIALIZED (
    SELECT one, other
    FROM pairs
    JOIN compared_releases a ON a.series_id = one
    JOIN compared_releases b ON b.series_id = other AND b.observation_date = a.observation_date
    WHERE a.revision IS NOT NULL AND b.revision IS NOT NULL
    GROUP BY one, other
    HAVING count(*) >= 24 AND stddev_pop(a.revision) > 1e-9 AND stddev_pop(b.revision) > 1e-9
        AND corr(a.revision, b.revision) >= 0.6
), reached (series_id, member) AS (
    SELECT DISTINCT series_id, series_id FROM compared_releases
    UNION
    SELECT series_id, other FROM reached JOIN linked ON one = member
)
SELECT series_id, min(member) AS group_id, count(*) AS group_size,
    (SELECT count(*) FROM linked WHERE one = series_id) AS links
FROM reached
GROUP BY series_id
