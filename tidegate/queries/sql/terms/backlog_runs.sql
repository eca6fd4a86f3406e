SELECT * FROM ingest_runs WHERE extraction_started_at >= TIMESTAMP '2026-02-01'
