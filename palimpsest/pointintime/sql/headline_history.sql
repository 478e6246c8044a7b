-- uses: compared_releases, observation_versions
WITH involved AS (
    SELECT r.series_id, r.observation_date, measure, v.observation_date = r.observation_date AS own,
        valid_from, valid_to, value
    FROM (
        SELECT *, unnest([observation_date, if(measure <> 'value', prior_period, NULL)]) AS period
        FROM compared_releases
    ) r
    JOIN observation_versions v ON v.series_id = r.series_id AND v.observation_date = r.period
), turning_days AS (
    SELECT DISTINCT series_id, observation_date, unnest([valid_from, valid_to + 1]) AS day FROM involved
), pairs AS (
    SELECT series_id, observation_date, measure, day,
        max(struct_pack(valid_from, value)) FILTER (own AND day BETWEEN valid_from AND valid_to) AS v,
        max(struct_pack(valid_from, value)) FILTER (NOT own AND day BETWEEN valid_from AND valid_to) AS p
    FROM turning_days
    JOIN involved USING (series_id, observation_date)
    GROUP BY ALL
), changes AS (
    SELECT * FROM pairs
    WINDOW days AS (PARTITION BY series_id, observation_date ORDER BY day)
    QUALIFY lag(v.valid_from) OVER days IS DISTINCT FROM v.valid_from
        OR lag(p.valid_from) OVER days IS DISTINCT FROM p.valid_from
)
SELECT series_id, observation_date, day AS valid_from,
    lead(day) OVER (PARTITION BY series_id, observation_date ORDER BY day) - 1 AS valid_to,
    v.value AS value, p.value AS prior_value,
    CASE
        WHEN measure = 'value' THEN v.value
        WHEN measure = 'change' THEN v.value - p.value
        WHEN measure = 'percent_change' AND p.value <> 0 THEN 100 * (v.value / p.value - 1)
    END AS headline
FROM changes
QUALIFY headline IS NOT NULL
