-- uses: compared_releases, headline_as_of
WITH readings AS (
    SELECT r.*, headline FROM compared_releases r LEFT JOIN headline_as_of USING (series_id, observation_date)
), pairs AS (
    SELECT y.series_id, y, x
    FROM readings y
    JOIN readings x ON x.series_id = y.series_id AND x.observation_date = y.prior_period
), fits AS (
    SELECT series_id, count(*) AS training_pairs,
        regr_slope(y.headline, x.headline) AS slope_then, regr_intercept(y.headline, x.headline) AS base_then,
        regr_slope(y.latest_headline, x.latest_headline) AS slope_now,
        regr_intercept(y.latest_headline, x.latest_headline) AS base_now
    FROM pairs
    WHERE y.headline + x.headline + y.latest_headline + x.latest_headline IS NOT NULL
    GROUP BY series_id
    HAVING count(*) >= 12 AND stddev_pop(x.headline) > 1e-9 AND stddev_pop(x.latest_headline) > 1e-9
), tests AS (
    SELECT * FROM pairs WHERE y.first_release_date > DATE '2024-06-28' AND y.revision + x.revision IS NOT NULL
)
SELECT series_id, training_pairs, count(y.revision) AS test_pairs, slope_then, slope_now,
    sqrt(favg(pow(y.latest_headline - base_then - slope_then * x.first_headline, 2))) AS rmse_real_time,
    sqrt(favg(pow(y.latest_headline - base_now - slope_now * x.latest_headline, 2))) AS rmse_hindsight
FROM fits
LEFT JOIN tests USING (series_id)
GROUP BY series_id, training_pairs, slope_then, slope_now
