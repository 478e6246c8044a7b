-- uses: observation_versions, series_catalog
WITH faster AS (
    SELECT series_id, date_trunc('quarter', observation_date)::DATE AS quarter, observation_date, valid_from, valid_to, value
    FROM observation_versions JOIN series_catalog USING (series_id)
    WHERE frequency IN ('W', 'M')
), days AS (
    SELECT series_id, quarter, valid_from AS day FROM faster UNION SELECT series_id, quarter, valid_to + 1 FROM faster
), known AS (
    SELECT faster.*, day FROM days JOIN faster USING (series_id, quarter)
    WHERE day BETWEEN valid_from AND valid_to
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY faster.series_id, observation_date, day)
), taken AS (
    SELECT series_id, quarter, day, count(*) AS periods, avg(value) AS mean_value, max(observation_date) AS last_period,
        string_agg(concat(observation_date, valid_from), ',' ORDER BY observation_date) AS members
    FROM known WHERE value IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT * FROM days LEFT JOIN taken USING (series_id, quarter, day)
    QUALIFY members IS DISTINCT FROM lag(members) OVER (PARTITION BY series_id, quarter ORDER BY day)
)
SELECT series_id, quarter, day AS valid_from, lead(day) OVER (PARTITION BY series_id, quarter ORDER BY day) - 1 AS valid_to,
    periods, mean_value, last_period
FROM starts
QUALIFY members IS NOT NULL
