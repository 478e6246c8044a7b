-- uses: counting_pages
SELECT pull_id, content -> '$.seriess[0]' AS description
FROM counting_pages
WHERE endpoint = 'series' AND page_offset = 0
    AND json_array_length(content -> 'seriess') = 1 AND json_type(content -> '$.seriess[0]') = 'OBJECT'
