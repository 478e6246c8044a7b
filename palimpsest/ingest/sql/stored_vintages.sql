SELECT series_id, max(vintage_through) AS stored_vintage FROM raw_observations GROUP BY series_id
