-- uses: landed_vintage_dates
SELECT pull_id, try_cast(named AS DATE) AS latest
FROM (
    SELECT pull_id, max(vintage_date) AS named
    FROM landed_vintage_dates
    WHERE endpoint = 'latest' AND page_offset = 0
    GROUP BY pull_id
)
WHERE coalesce(try_cast(named AS DATE)::TEXT = named AND len(named) = 10, false)
