-- uses: observation_versions, series_catalog
WITH present AS (
    SELECT DISTINCT series_id, observation_date FROM observation_versions
), extents AS (
    SELECT series_id, frequency, min(observation_date) AS earliest, max(observation_date) AS latest
    FROM present
    JOIN series_catalog USING (series_id)
    GROUP BY ALL
), expected AS (
    SELECT series_id, frequency,
        (earliest + CASE frequency WHEN 'W' THEN to_days(7 * n) WHEN 'M' THEN to_months(n)
            WHEN 'Q' THEN to_months(3 * n) END)::DATE AS observation_date
    FROM (SELECT *, unnest(range((latest - earliest) // 7 + 1))::INT AS n FROM extents)
    WHERE observation_date <= latest
)
SELECT series_id, m.observation_date AS missing_date, frequency,
    max(p.observation_date) FILTER (p.observation_date < m.observation_date) AS previous_present,
    min(p.observation_date) FILTER (p.observation_date > m.observation_date) AS next_present
FROM (SELECT * FROM expected ANTI JOIN present USING (series_id, observation_date)) m
JOIN present p USING (series_id)
GROUP BY series_id, m.observation_date, frequency
