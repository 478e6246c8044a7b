SELECT series_id, first(data_version ORDER BY built_at DESC, data_version DESC NULLS LAST) AS recorded_version
FROM build_marks
GROUP BY series_id
