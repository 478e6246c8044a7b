-- uses: observation_versions
WITH stories AS (
    SELECT series_id, count(*) AS versions,
        list((observation_date, valid_from, valid_to, value) ORDER BY observation_date, valid_from) AS story
    FROM observation_versions
    GROUP BY series_id
)
SELECT unnest(list(series_id)) AS series_id, min(series_id) AS group_id, count(*) AS group_size, versions
FROM stories
GROUP BY story, versions
HAVING count(*) > 1
