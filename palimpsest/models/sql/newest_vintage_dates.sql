-- uses: newest_calendar_rows
SELECT series_id, try_cast(sent AS DATE) AS vintage_date
FROM (SELECT series_id, vintage_date AS sent FROM newest_calendar_rows)
WHERE coalesce(try_cast(sent AS DATE)::TEXT = sent AND len(sent) = 10, false)
