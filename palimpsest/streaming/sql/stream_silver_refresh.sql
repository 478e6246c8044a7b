-- uses: observation_versions
SELECT * FROM observation_versions
