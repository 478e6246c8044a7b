-- uses: compared_releases, observation_versions
WITH horizons AS (
    SELECT *, first_release_date + horizon_days AS day
    FROM (SELECT *, unnest([30, 90, 365, 1095]) AS horizon_days FROM compared_releases) r
    WHERE day <= (SELECT max(valid_from) FROM observation_versions v WHERE v.series_id = r.series_id)
), readings AS (
    SELECT h.series_id, h.observation_date, measure, horizon_days, first_headline,
        arg_max_null(value, valid_from) FILTER (period = h.observation_date) AS own,
        arg_max_null(value, valid_from) FILTER (period = prior_period) AS earlier
    FROM (SELECT *, unnest([observation_date, prior_period]) AS period FROM horizons) h
    JOIN observation_versions v ON v.series_id = h.series_id AND v.observation_date = h.period
    WHERE day BETWEEN valid_from AND valid_to
    GROUP BY ALL
), moves AS (
    SELECT *,
    CASE
        WHEN measure = 'value' THEN own
        WHEN measure = 'change' THEN own - earlier
        WHEN measure = 'percent_change' AND earlier <> 0 THEN 100 * (own / earlier - 1)
    END - first_headline AS move
    FROM readings
)
SELECT series_id, horizon_days, count(*) AS observations,
    count(*) FILTER (abs(move) > 1e-9) / count(*) AS share_revised,
    favg(move) AS mean_move, favg(abs(move)) AS mean_abs_move
FROM moves
WHERE move IS NOT NULL
GROUP BY series_id, horizon_days
