SELECT source_name, max(committed_watermark)::TIMESTAMP AS committed_watermark
FROM ingest_runs
WHERE status = 'succeeded'
GROUP BY 1
