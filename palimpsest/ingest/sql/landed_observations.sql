-- uses: counting_pages, page_reconciliation
WITH complete AS (
    SELECT pull_id, series_id, page_offset, json_extract(content, '$.observations[*]') AS items
    FROM counting_pages
    JOIN page_reconciliation USING (pull_id, endpoint)
    JOIN pulls USING (pull_id)
    WHERE endpoint = 'observations' AND verdict = 'complete'
)
SELECT pull_id, page_offset + place - 1 AS item_index, series_id, item ->> 'date' AS date,
    item ->> 'realtime_start' AS realtime_start, item ->> 'realtime_end' AS realtime_end, item ->> 'value' AS value
FROM (SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS place FROM complete)
