-- uses: written_snapshots
SELECT dataset, series_id, vintage_through, digest, row_count FROM written_snapshots
