-- uses: observation_versions
SELECT series_id, observation_date,
    arg_max_null(value, valid_from) FILTER (DATE '2024-06-28' BETWEEN valid_from AND valid_to) AS value_20240628,
    arg_max_null(value, valid_from) FILTER (DATE '2025-01-31' BETWEEN valid_from AND valid_to) AS value_20250131,
    arg_max_null(value, valid_from) FILTER (DATE '2025-06-30' BETWEEN valid_from AND valid_to) AS value_20250630,
    arg_max_null(value, valid_from) FILTER (DATE '2026-01-30' BETWEEN valid_from AND valid_to) AS value_20260130,
    arg_max_null(value, valid_from) FILTER (is_current) AS value_now,
    list_unique([value_20240628, value_20250131, value_20250630, value_20260130, value_now])::INT AS distinct_values
FROM observation_versions
GROUP BY series_id, observation_date
