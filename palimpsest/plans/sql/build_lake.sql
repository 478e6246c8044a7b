-- uses: typed_snapshots, newest_vintage_dates, series_catalog, observation_versions
-- uses: release_revisions, series_revision_summary, history_rewrites
SELECT 'typed_snapshots' AS model, count(*) AS row_count, count(DISTINCT series_id) AS series_count
FROM typed_snapshots
UNION ALL SELECT 'newest_vintage_dates', count(*), count(DISTINCT series_id) FROM newest_vintage_dates
UNION ALL SELECT 'series_catalog', count(*), count(DISTINCT series_id) FROM series_catalog
UNION ALL SELECT 'observation_versions', count(*), count(DISTINCT series_id) FROM observation_versions
UNION ALL SELECT 'release_revisions', count(*), count(DISTINCT series_id) FROM release_revisions
UNION ALL SELECT 'series_revision_summary', count(*), count(DISTINCT series_id) FROM series_revision_summary
UNION ALL SELECT 'history_rewrites', count(*), count(DISTINCT series_id) FROM history_rewrites
