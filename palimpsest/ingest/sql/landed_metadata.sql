-- uses: landed_descriptions
SELECT pull_id, entry.key AS field, series_id, entry.value AS value
FROM (
    SELECT pull_id, unnest(map_entries(description::MAP(VARCHAR, VARCHAR))) AS entry FROM landed_descriptions
)
JOIN pulls USING (pull_id)
