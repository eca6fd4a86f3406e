WITH judged AS (
    SELECT *,
        CASE
            WHEN outside_count > 0 THEN 'batch_synced_at_window_violation_count'
            WHEN extracted_count IS DISTINCT FROM raw_count + reject_count
                + coalesce(duplicate_count, 0)
            THEN 'batch_row_count_reconciliation'
        END AS failed_rule
    FROM ({{measured_backlog}})
    WHERE status = 'succeeded'
)
SELECT batch_id, if(failed_rule IS NULL, 'succeeded', 'failed') AS status, failed_rule,
    if(failed_rule IS NULL, raw_count, 0) AS published_raw_count,
    if(failed_rule IS NULL, reject_count, 0) AS published_reject_count,
    if(failed_rule IS NULL, extraction_end_synced_at, NULL)::TIMESTAMP AS committed_watermark
FROM judged
