-- uses: observation_versions
-- Every period that had a value on a day that a lookup asks about, numbered from the newest.
SELECT *, row_number() OVER (PARTITION BY series_id, known_on ORDER BY observation_date DESC) AS place
FROM (
    SELECT series_id, known_on, observation_date,
        arg_max_null(value, valid_from) AS value, max(valid_from) AS valid_from
    FROM (SELECT DISTINCT series_id, known_on FROM asof_lookups)
    JOIN observation_versions USING (series_id)
    WHERE known_on BETWEEN valid_from AND valid_to
    GROUP BY series_id, known_on, observation_date
)
WHERE value IS NOT NULL
