-- uses: latest_releases, stored_vintages, landed_descriptions, page_reconciliation
-- uses: landed_observations, landed_vintage_dates
WITH evidence AS (
    SELECT p.*, latest, stored_vintage, description,
        (
            SELECT list(received) FROM page_reconciliation r WHERE r.pull_id = p.pull_id AND verdict = 'complete'
        ) AS sizes,
        (SELECT max(realtime_start) FROM landed_observations o WHERE o.pull_id = p.pull_id) AS started,
        (
            SELECT max(vintage_date) FROM landed_vintage_dates v
            WHERE v.pull_id = p.pull_id AND endpoint = 'vintage_dates'
        ) AS listed
    FROM pulls p
    LEFT JOIN latest_releases USING (pull_id)
    LEFT JOIN landed_descriptions USING (pull_id)
    LEFT JOIN stored_vintages USING (series_id)
), decided AS (
    SELECT *, CASE
        WHEN latest IS NULL THEN ['failed', 'no_vintage']
        WHEN as_of IS NULL AND NOT forced AND stored_vintage >= latest THEN ['current', 'up_to_date']
        WHEN description IS NULL THEN ['failed', 'metadata']
        WHEN (description ->> 'notes') ILIKE '%copyright%' THEN ['refused', 'copyright']
        WHEN len(sizes) IS DISTINCT FROM 2 THEN ['failed', 'paging']
        WHEN list_min(sizes) = 0 THEN ['failed', 'empty']
        WHEN started = listed AND coalesce(try_cast(started AS DATE)::TEXT = started AND len(started) = 10, false)
            THEN ['accepted', 'ok']
        ELSE ['failed', 'release_mismatch']
    END AS ruling
    FROM evidence
)
SELECT pull_id, series_id, ruling[1] AS verdict, ruling[2] AS reason,
    CASE WHEN verdict = 'accepted' THEN started::DATE END AS newest_vintage
FROM decided
