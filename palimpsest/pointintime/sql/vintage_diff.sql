-- uses: observation_versions, vintage_matrix
SELECT series_id, observation_date,
    CASE WHEN value_20250630 IS NULL THEN 'added' WHEN value_20260130 IS NULL THEN 'withdrawn' ELSE 'revised' END
        AS kind,
    value_20250630 AS value_before, value_20260130 AS value_after, value_20260130 - value_20250630 AS difference,
    count(*) FILTER (valid_from BETWEEN DATE '2025-07-01' AND DATE '2026-01-30') AS versions_between
FROM vintage_matrix
JOIN observation_versions USING (series_id, observation_date)
WHERE value_20250630 IS DISTINCT FROM value_20260130
GROUP BY ALL
