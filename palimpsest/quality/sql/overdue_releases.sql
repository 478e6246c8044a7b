-- uses: newest_vintage_dates
WITH calendars AS (
    SELECT series_id, list_sort(list(DISTINCT vintage_date)) AS days
    FROM newest_vintage_dates
    WHERE vintage_date <= DATE '2026-09-21'
    GROUP BY series_id
)
SELECT series_id, days[-1] AS last_release,
    list_median([(days[n + 1] - days[n])::DOUBLE FOR n IN range(1, len(days))]) AS usual_pause_days,
    (DATE '2026-09-21' - last_release)::INT AS silent_days
FROM calendars
WHERE silent_days > 2 * usual_pause_days
