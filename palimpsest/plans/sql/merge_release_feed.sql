-- uses: feed_releases, observation_versions
WITH offered AS (
    SELECT series_id, observation_date, valid_from, valid_to, value, false AS is_new FROM observation_versions
    UNION ALL
    SELECT series_id, observation_date, release_date, DATE '9999-12-31', value, true
    FROM feed_releases r
    WHERE release_date > ALL (SELECT valid_from FROM observation_versions v WHERE v.series_id = r.series_id)
), kept AS (
    SELECT * FROM offered
    WINDOW story AS (PARTITION BY series_id, observation_date ORDER BY valid_from)
    QUALIFY NOT is_new OR row_number() OVER story = 1 OR lag(value) OVER story IS DISTINCT FROM value
)
SELECT series_id, observation_date, valid_from,
    if(lead(is_new) OVER story, least(valid_to, lead(valid_from) OVER story - 1), valid_to) AS valid_to,
    row_number() OVER story AS version_number, value, is_new
FROM kept
WINDOW story AS (PARTITION BY series_id, observation_date ORDER BY valid_from)
QUALIFY bool_or(is_new) OVER (PARTITION BY series_id, observation_date)
