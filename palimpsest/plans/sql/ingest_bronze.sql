-- uses: pull_verdicts, pull_snapshots, written_snapshots, stored_vintages
SELECT pull_id, series_id,
    CASE
        WHEN verdict <> 'accepted' THEN verdict
        WHEN pull_id IN (SELECT pull_id FROM written_snapshots WHERE dataset = 'observations') THEN 'new'
        ELSE 'unchanged'
    END AS status,
    if(verdict = 'current', stored_vintage, newest_vintage) AS vintage_through,
    coalesce((SELECT row_count FROM pull_snapshots s WHERE s.pull_id = v.pull_id AND dataset = 'observations'), 0)
        AS row_count,
    coalesce((SELECT row_count FROM pull_snapshots s WHERE s.pull_id = v.pull_id AND dataset = 'vintage_dates'), 0)
        AS vintages,
    (SELECT count(*) FROM written_snapshots w WHERE w.pull_id = v.pull_id) AS objects_written
FROM pull_verdicts v
LEFT JOIN stored_vintages USING (series_id)
