-- The first usable attempt at each page, with its parsed body.
SELECT page_id, pull_id, endpoint, page_offset, content
FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS content FROM api_pages)
WHERE http_status = 200 AND json_type(content) = 'OBJECT'
QUALIFY page_id = min(page_id) OVER (PARTITION BY pull_id, endpoint, page_offset)
