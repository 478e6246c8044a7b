-- uses: observation_versions
WITH matched AS (
    SELECT l.*, count(v.valid_from) AS versions,
        max(struct_pack(valid_from, value, version_number)) FILTER (known_on BETWEEN valid_from AND valid_to) AS known
    FROM asof_lookups l
    LEFT JOIN observation_versions v USING (series_id, observation_date)
    GROUP BY ALL
)
SELECT lookup_id,
    CASE
        WHEN series_id IS NULL OR observation_date IS NULL OR known_on IS NULL THEN 'invalid'
        WHEN versions = 0 THEN 'no_observation'
        WHEN known IS NULL THEN 'not_known'
        WHEN known.value IS NULL THEN 'gap'
        ELSE 'known'
    END AS status,
    known.value AS value, known.valid_from AS valid_from, known.version_number AS version_number
FROM matched
