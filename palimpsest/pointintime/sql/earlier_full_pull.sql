-- uses: observation_versions
SELECT series_id, observation_date, valid_from, if(valid_to >= pulled_on, DATE '9999-12-31', valid_to) AS valid_to,
    value, pulled_on, max(valid_from) OVER (PARTITION BY series_id) AS vintage_through
FROM (SELECT *, max(valid_from) OVER (PARTITION BY series_id) - 1 AS pulled_on FROM observation_versions)
WHERE valid_from <= pulled_on
