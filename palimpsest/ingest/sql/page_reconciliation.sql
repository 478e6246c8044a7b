-- uses: counting_pages
WITH sized AS (
    SELECT pull_id, endpoint, page_offset, try_cast(content ->> 'count' AS BIGINT) AS reported,
        coalesce(json_array_length(content -> endpoint), 0)::BIGINT AS items
    FROM counting_pages
), placed AS (
    SELECT *, first(reported) OVER so_far AS expected, sum(items) OVER so_far - items AS items_before
    FROM sized
    WINDOW so_far AS (PARTITION BY pull_id, endpoint ORDER BY page_offset)
), requests AS (
    SELECT pull_id, endpoint, count(*) AS attempts
    FROM api_pages
    WHERE endpoint IN ('observations', 'vintage_dates')
    GROUP BY pull_id, endpoint
)
SELECT pull_id, endpoint, attempts, count(page_offset) AS pages, expected,
    coalesce(sum(items), 0)::BIGINT AS received,
    CASE
        WHEN expected IS NULL THEN 'no_page'
        WHEN bool_or(reported IS DISTINCT FROM expected) THEN 'count_changed'
        WHEN bool_or(items = 0 AND page_offset < expected) THEN 'empty_page'
        WHEN bool_or(page_offset <> items_before) THEN 'offset_mismatch'
        WHEN received <> expected THEN 'wrong_total'
        ELSE 'complete'
    END AS verdict
FROM requests
LEFT JOIN placed USING (pull_id, endpoint)
GROUP BY pull_id, endpoint, attempts, expected
