-- uses: latest_releases, stored_vintages
WITH offered AS (
    SELECT series_id, max(latest) AS latest_vintage
    FROM latest_releases
    JOIN pulls USING (pull_id)
    WHERE as_of IS NULL
    GROUP BY series_id
)
SELECT DISTINCT list_name, series_id, stored_vintage, latest_vintage,
    CASE
        WHEN count(*) OVER list > count(DISTINCT series_id) OVER list THEN 'list_rejected'
        WHEN latest_vintage IS NULL THEN 'unknown'
        WHEN stored_vintage IS NULL OR stored_vintage < latest_vintage THEN 'download'
        WHEN stored_vintage > latest_vintage THEN 'ahead'
        ELSE 'current'
    END AS action
FROM series_lists
LEFT JOIN stored_vintages USING (series_id)
LEFT JOIN offered USING (series_id)
WINDOW list AS (PARTITION BY list_name)
