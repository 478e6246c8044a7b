-- uses: ingest_bronze
SELECT run_id, count(*) AS pull_count,
    count(*) FILTER (status = 'new') AS new_count, count(*) FILTER (status = 'current') AS current_count,
    count(*) FILTER (status = 'unchanged') AS unchanged_count, count(*) FILTER (status = 'refused') AS refused_count,
    count(*) FILTER (status = 'failed') AS failed_count,
    sum(row_count)::BIGINT AS row_count, sum(objects_written)::BIGINT AS objects_written,
    (SELECT count(*) FROM api_pages JOIN pulls asked USING (pull_id) WHERE asked.run_id = p.run_id) AS requests,
    max(status = 'failed')::INT AS exit_code
FROM pulls p
JOIN ingest_bronze USING (pull_id)
GROUP BY run_id
