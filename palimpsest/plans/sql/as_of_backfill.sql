-- uses: screened_observations
WITH asked AS (
    SELECT series_id, unnest(['2024-06-28', '2025-01-31', '2025-06-30', '2026-01-30']) AS day
    FROM (SELECT DISTINCT series_id FROM raw_observations)
), lines AS (
    SELECT series_id, day, realtime_start,
        to_json(struct_pack(date, realtime_end := least(realtime_end, day), realtime_start, value))::VARCHAR AS line
    FROM screened_observations
    JOIN asked USING (series_id)
    WHERE in_newest AND bad_column IS NULL AND realtime_start <= day
), rebuilt AS (
    SELECT series_id, day::DATE AS as_of, max(realtime_start)::DATE AS vintage_through, count(line) AS row_count,
        sha256(string_agg(line, chr(10) ORDER BY line)) AS digest
    FROM asked
    LEFT JOIN lines USING (series_id, day)
    GROUP BY series_id, day
)
SELECT series_id, as_of,
    CASE
        WHEN row_count = 0 THEN 'failed'
        WHEN as_of > min(as_of) OVER (PARTITION BY series_id, vintage_through, digest) THEN 'unchanged'
        WHEN (series_id, vintage_through, digest) IN (
            SELECT (series_id, vintage_through, _content_sha256) FROM raw_observations
        ) THEN 'unchanged'
        ELSE 'new'
    END AS status,
    vintage_through, row_count, digest
FROM rebuilt
