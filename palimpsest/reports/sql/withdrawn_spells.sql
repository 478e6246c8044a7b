-- uses: observation_versions, observation_histories
WITH gaps AS (
    SELECT *, version_number - row_number() OVER (PARTITION BY series_id, observation_date ORDER BY valid_from) AS run
    FROM observation_versions
    WHERE value IS NULL
), runs AS (
    SELECT series_id, observation_date, min(version_number) AS opens, max(version_number) AS closes
    FROM gaps
    GROUP BY series_id, observation_date, run
)
SELECT series_id, observation_date, starts[opens] AS gap_from, ends[closes] AS gap_to,
    closes - opens + 1 AS gap_versions,
    published_values[opens - 1] AS value_before, published_values[closes + 1] AS value_after,
    CASE
        WHEN opens > 1 THEN if(closes < versions, 'withdrawn', 'retired')
        ELSE if(closes < versions, 'delayed', 'never_published')
    END AS kind
FROM runs
JOIN observation_histories USING (series_id, observation_date)
