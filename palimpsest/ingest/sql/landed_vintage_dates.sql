-- uses: counting_pages
SELECT pull_id, endpoint, page_offset, unnest(json_extract_string(content, '$.vintage_dates[*]')) AS vintage_date
FROM counting_pages
