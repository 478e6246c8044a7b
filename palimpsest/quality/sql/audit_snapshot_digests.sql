WITH lines AS (
    SELECT 'observations' AS dataset, series_id, vintage_through, _content_sha256 AS stored_digest,
        to_json(struct_pack(date, realtime_end, realtime_start, value))::VARCHAR AS line
    FROM raw_observations
    UNION ALL
    SELECT 'vintage_dates', series_id, vintage_through, _content_sha256, to_json(struct_pack(vintage_date))::VARCHAR
    FROM raw_vintage_dates
)
SELECT * EXCLUDE (line), sha256(string_agg(line, chr(10) ORDER BY line)) AS computed_digest, count(*) AS row_count
FROM lines
GROUP BY dataset, series_id, vintage_through, stored_digest
HAVING computed_digest <> stored_digest
