-- uses: mature_revisions
WITH fits AS (
    SELECT series_id, count(*) AS observations,
        covar_pop(revision, first_headline) / var_pop(first_headline) AS slope_on_first,
        covar_pop(revision, latest_headline) / var_pop(latest_headline) AS slope_on_latest,
        corr(revision, first_headline) AS r_first, corr(revision, latest_headline) AS r_latest
    FROM mature_revisions
    GROUP BY series_id
    HAVING count(*) >= 12 AND stddev_pop(revision) > 1e-9
        AND stddev_pop(first_headline) > 1e-9 AND stddev_pop(latest_headline) > 1e-9
), tested AS (
    SELECT *, r_first ** 2 * (observations - 2) > 4 * (1 - r_first ** 2) AS noise,
        r_latest ** 2 * (observations - 2) > 4 * (1 - r_latest ** 2) AS news
    FROM fits
)
SELECT series_id, observations, slope_on_first, slope_on_latest,
    if(noise, if(news, 'both', 'noise'), if(news, 'news', 'neither')) AS kind
FROM tested
