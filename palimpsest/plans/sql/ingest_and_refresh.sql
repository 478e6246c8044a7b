-- uses: written_snapshots, landed_observations, landed_vintage_dates, landed_descriptions, stored_vintages
WITH lineage AS MATERIALIZED (
    SELECT pull_id, dataset, w.series_id, vintage_through, requested_at AS _ingested_at, digest AS _content_sha256,
        as_of::VARCHAR AS _as_of
    FROM written_snapshots w
    JOIN pulls USING (pull_id)
), all_observations AS MATERIALIZED (
    SELECT * FROM raw_observations
    UNION ALL BY NAME
    SELECT * FROM lineage JOIN landed_observations USING (pull_id, series_id) WHERE dataset = 'observations'
), all_vintage_dates AS MATERIALIZED (
    SELECT * FROM raw_vintage_dates
    UNION ALL BY NAME
    SELECT * FROM lineage JOIN landed_vintage_dates USING (pull_id)
    WHERE dataset = 'vintage_dates' AND endpoint = dataset
), all_series AS MATERIALIZED (
    SELECT * FROM raw_series
    UNION ALL BY NAME
    SELECT lineage.*, description ->> 'frequency_short' AS frequency_short
    FROM lineage
    JOIN landed_descriptions USING (pull_id)
    WHERE dataset = 'series'
), moved AS MATERIALIZED (
    SELECT series_id, stored_vintage AS vintage_before, max(vintage_through) AS vintage_after
    FROM all_observations
    LEFT JOIN stored_vintages USING (series_id)
    GROUP BY series_id, stored_vintage
    HAVING vintage_after IS DISTINCT FROM vintage_before
)
SELECT * FROM (
    WITH raw_observations AS (FROM all_observations),
        raw_vintage_dates AS (FROM all_vintage_dates),
        raw_series AS (FROM all_series),
        silver AS MATERIALIZED (${observation_versions}),
        gold AS MATERIALIZED (${release_revisions}),
        summary AS MATERIALIZED (${series_revision_summary})
    SELECT m.*,
        (SELECT count(*) FROM silver WHERE series_id = m.series_id) AS versions,
        (
            SELECT count(*) FROM silver WHERE series_id = m.series_id AND (valid_from <= vintage_before) IS NOT TRUE
        ) AS new_versions,
        (SELECT count(*) FROM gold WHERE series_id = m.series_id) AS observations,
        coalesce(summary.observations, 0) AS mature_observations, mean_revision, median_abs_revision
    FROM moved m
    LEFT JOIN summary USING (series_id)
)
