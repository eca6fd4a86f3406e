count(*) AS violation_count, count(DISTINCT batch_id) AS unknown_batch_count
FROM $1 ANTI JOIN ingest_runs USING (batch_id)
