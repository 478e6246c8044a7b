-- uses: rejected_rows, check_required_fields, check_duplicate_keys, check_reference_data, check_version_dates
-- uses: check_contiguous_versions, check_one_current_version, check_versions_differ, check_versions_on_vintages
-- uses: check_vintages_start_versions, check_gold_tables, check_snapshot_partitions, history_rewrites
WITH counts (check_name, violations) AS (
    SELECT 'rejected_rows', count(*) FROM rejected_rows
    UNION ALL SELECT 'check_required_fields', count(*) FROM check_required_fields
    UNION ALL SELECT 'check_duplicate_keys', count(*) FROM check_duplicate_keys
    UNION ALL SELECT 'check_reference_data', count(*) FROM check_reference_data
    UNION ALL SELECT 'check_version_dates', count(*) FROM check_version_dates
    UNION ALL SELECT 'check_contiguous_versions', count(*) FROM check_contiguous_versions
    UNION ALL SELECT 'check_one_current_version', count(*) FROM check_one_current_version
    UNION ALL SELECT 'check_versions_differ', count(*) FROM check_versions_differ
    UNION ALL SELECT 'check_versions_on_vintages', count(*) FROM check_versions_on_vintages
    UNION ALL SELECT 'check_vintages_start_versions', count(*) FROM check_vintages_start_versions
    UNION ALL SELECT 'check_gold_tables', count(*) FROM check_gold_tables
    UNION ALL SELECT 'check_snapshot_partitions', count(*) FROM check_snapshot_partitions
    UNION ALL SELECT 'history_rewrites', count(*) FROM history_rewrites
)
SELECT *, violations = 0 AS passed FROM counts
