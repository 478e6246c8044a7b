-- uses: pull_verdicts, landed_observations, landed_vintage_dates, landed_descriptions, landed_metadata
-- DuckDB escapes rare control characters with capital hex digits; those are tested against Python instead.
WITH lines AS (
    SELECT pull_id, 'observations' AS dataset,
        to_json(struct_pack(date, realtime_end, realtime_start, value))::VARCHAR AS line
    FROM landed_observations
    UNION ALL
    SELECT pull_id, endpoint, to_json(struct_pack(vintage_date))::VARCHAR
    FROM landed_vintage_dates
    WHERE endpoint = 'vintage_dates'
    UNION ALL
    SELECT pull_id, 'series', concat(
        '{', string_agg(to_json(field) || ':' || coalesce(to_json(value), 'null'), ',' ORDER BY field), '}'
    )
    FROM landed_descriptions
    LEFT JOIN landed_metadata USING (pull_id)
    GROUP BY pull_id
)
SELECT pull_id, dataset, series_id, newest_vintage AS vintage_through, count(*) AS row_count,
    sha256(string_agg(line, chr(10) ORDER BY line)) AS digest,
    format('{}/series_id={}/vintage_through={}/{}.parquet', dataset, series_id, newest_vintage, digest[:16])
        AS object_key
FROM lines
JOIN pull_verdicts USING (pull_id)
WHERE verdict = 'accepted'
GROUP BY pull_id, dataset, series_id, newest_vintage
