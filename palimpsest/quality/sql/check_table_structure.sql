-- uses: observation_versions, release_revisions, series_revision_summary
SELECT 'observation_versions' AS table_name, test, violations FROM (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS('^(series_id|observation_date|valid_.*|version_number|is_current)$'))
                AS "\1_filled",
            count(*) - count(DISTINCT (series_id, observation_date, valid_from)) AS key_unique
        FROM observation_versions
    ) ON COLUMNS(*) INTO NAME test VALUE violations
)
UNION ALL
SELECT 'release_revisions', test, violations FROM (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS('^(series_id|observation_date|measure|versions)$')) AS "\1_filled",
            count(*) - count(DISTINCT (series_id, observation_date)) AS key_unique
        FROM release_revisions
    ) ON COLUMNS(*) INTO NAME test VALUE violations
)
UNION ALL
SELECT 'series_revision_summary', test, violations FROM (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS('^(series_id|observations|share_revised)$')) AS "\1_filled",
            count(*) - count(DISTINCT series_id) AS key_unique
        FROM series_revision_summary
    ) ON COLUMNS(*) INTO NAME test VALUE violations
)
