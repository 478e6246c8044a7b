-- uses: observation_versions
WITH numbered AS (
    SELECT *, count(*) FILTER (version_number = 1 OR value IS DISTINCT FROM previous_value)
        OVER (PARTITION BY series_id, observation_date ORDER BY valid_from) AS run
    FROM observation_versions
), runs AS (
    SELECT series_id, observation_date, run, min(valid_from) AS opens, arg_min(valid_to, valid_from) AS old_end,
        arg_min_null(value, valid_from) AS value, count(*) - 1 AS absorbed
    FROM numbered
    GROUP BY series_id, observation_date, run
)
SELECT series_id, observation_date, opens AS valid_from,
    lead(opens - 1, 1, DATE '9999-12-31') OVER (PARTITION BY series_id, observation_date ORDER BY run) AS valid_to,
    run AS version_number, value, absorbed, valid_to <> old_end AS end_changed
FROM runs
