SELECT *,
    CASE
        WHEN observations_vintage IS NULL OR observations_vintage < metadata_vintage
            OR observations_vintage < calendar_vintage THEN 'unfinished'
        ELSE 'companion_missing'
    END AS state
FROM (SELECT series_id, max(vintage_through) AS metadata_vintage FROM raw_series GROUP BY ALL)
FULL JOIN (SELECT series_id, max(vintage_through) AS calendar_vintage FROM raw_vintage_dates GROUP BY ALL)
    USING (series_id)
FULL JOIN (SELECT series_id, max(vintage_through) AS observations_vintage FROM raw_observations GROUP BY ALL)
    USING (series_id)
WHERE (metadata_vintage = calendar_vintage AND calendar_vintage = observations_vintage) IS NOT TRUE
