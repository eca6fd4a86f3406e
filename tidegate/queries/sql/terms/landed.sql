-- The raw rows of succeeded runs, each with its place in the order in which they apply.
SELECT raw.*, extraction_started_at::TIMESTAMP AS seen_at,
    row_number() OVER (
        ORDER BY extraction_started_at, batch_id, source_row_number, ingestion_id
    ) AS place
FROM raw_observations AS raw JOIN ingest_runs USING (batch_id)
WHERE status = 'succeeded'
