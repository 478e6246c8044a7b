-- uses: release_revisions, newest_vintage_dates
SELECT * FROM release_revisions r
WHERE revision IS NOT NULL AND first_release_date <= (
    SELECT max(vintage_date) - INTERVAL 3 YEAR FROM newest_vintage_dates c WHERE c.series_id = r.series_id
)
