-- uses: observation_versions
WITH moves AS (
    SELECT series_id, valid_from AS release_date, count(*) AS changed, median(value / previous_value) AS factor
    FROM observation_versions
    WHERE value > 0 AND previous_value > 0
    GROUP BY series_id, valid_from
    HAVING factor > 1.05 OR factor < 0.95
)
SELECT series_id, release_date, count(DISTINCT observation_date) AS history, changed, factor
FROM moves
JOIN observation_versions USING (series_id)
WHERE valid_from < release_date
GROUP BY series_id, release_date, changed, factor
HAVING history >= 12 AND 10 * changed >= 8 * history
