-- uses: observation_versions
SELECT series_id, observation_date, value, valid_from, version_number
FROM observation_versions
WHERE DATE '2024-06-28' BETWEEN valid_from AND valid_to
QUALIFY valid_from = max(valid_from) OVER (PARTITION BY series_id, observation_date)
