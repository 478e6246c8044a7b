-- uses: screened_observations
WITH full_pulls AS (
    SELECT series_id, max(vintage_through) AS full_vintage
    FROM raw_observations
    WHERE coalesce(_as_of, '9999-12-31') = '9999-12-31'
    GROUP BY series_id
)
SELECT series_id, vintage_through, _ingested_at AS ingested_at, max(_as_of) AS as_of, full_vintage
FROM screened_observations
LEFT JOIN full_pulls USING (series_id)
WHERE in_newest AND _as_of <> '9999-12-31'
GROUP BY ALL
