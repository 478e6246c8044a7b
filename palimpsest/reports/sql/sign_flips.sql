-- uses: release_revisions
SELECT series_id, count(*) AS observations, count(*) FILTER (abs(turn) = 2) AS flips,
    count(*) FILTER (turn = -2) AS up_to_down, count(*) FILTER (turn = 2) AS down_to_up,
    flips / observations AS share_flipped, max(observation_date) FILTER (abs(turn) = 2) AS last_flip_date
FROM (SELECT *, sign(latest_headline) - sign(first_headline) AS turn FROM release_revisions)
WHERE turn IS NOT NULL
GROUP BY series_id
