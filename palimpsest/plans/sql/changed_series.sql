-- uses: stored_vintages, recorded_versions
SELECT series_id, recorded_version, stored_vintage AS stored_version
FROM stored_vintages
LEFT JOIN recorded_versions USING (series_id)
WHERE recorded_version IS DISTINCT FROM stored_vintage::VARCHAR
