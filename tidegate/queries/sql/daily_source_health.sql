WITH runs AS (
    SELECT run.*,
        (SELECT list(severity) FROM rule_results
            WHERE batch_id = run.batch_id AND status = 'failed')
            AS failures,
        (SELECT max(schema_hash) FROM schema_snapshots WHERE batch_id = run.batch_id) AS schema_hash
    FROM ingest_runs AS run
)
SELECT extraction_started_at::DATE AS metric_date, source_name,
    count(*) AS run_count,
    count(*) FILTER (status = 'succeeded') AS succeeded_run_count,
    count(*) FILTER (status = 'failed') AS failed_run_count,
    coalesce(sum(extracted_count), 0)::BIGINT AS extracted_record_count,
    coalesce(sum(loaded_count), 0)::BIGINT AS loaded_record_count,
    coalesce(sum(rejected_count), 0)::BIGINT AS rejected_record_count,
    coalesce(sum(len(failures)), 0)::BIGINT AS failed_quality_rule_count,
    coalesce(sum(len(list_filter(failures, lambda s: s = 'warning'))), 0)::BIGINT
        AS warning_quality_failure_count,
    coalesce(sum(len(list_filter(failures, lambda s: s = 'error'))), 0)::BIGINT
        AS error_quality_failure_count,
    max(committed_watermark)::TIMESTAMP AS latest_committed_watermark,
    last(schema_hash ORDER BY extraction_started_at, batch_id) FILTER (schema_hash IS NOT NULL)
        AS latest_schema_hash
FROM runs
GROUP BY 1, 2
