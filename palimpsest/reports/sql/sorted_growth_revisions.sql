-- uses: compared_releases
-- The values whose quantiles are sketched.
SELECT frequency, year(first_release_date) AS release_year, list_sort(list(abs(revision))) AS sizes
FROM compared_releases
WHERE measure = 'percent_change' AND revision IS NOT NULL
GROUP BY ALL
