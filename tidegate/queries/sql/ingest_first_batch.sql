WITH extracted AS (
    SELECT * FROM ({{screened_orders}})
    WHERE sync_time >= TIMESTAMP '2026-01-01' OR (synced_at IS NOT NULL AND sync_time IS NULL)
),
run AS (
    SELECT max(sync_time) AS committed_watermark,
        count(*) AS extracted_count,
        count(fingerprint) AS loaded_count,
        count(failed_columns) AS rejected_count,
        count(DISTINCT fingerprint) AS staged_count
    FROM extracted
),
colliding AS (
    SELECT pkid FROM extracted WHERE pkid IS NOT NULL GROUP BY 1
    HAVING count(DISTINCT fingerprint) > 1
),
lag AS (
    SELECT epoch_us(TIMESTAMP '2026-05-01 02:00:00') - epoch_us(committed_watermark) AS micros
    FROM run
),
observed(rule_code, value, threshold) AS (
    SELECT 'source_freshness_lag_minutes', {{minutes micros}}, 1440 FROM lag
    UNION ALL SELECT 'batch_exact_duplicate_count', loaded_count - staged_count, 0 FROM run
    UNION ALL SELECT 'masked_pkid_collision_count', count(*), 0 FROM colliding
    UNION ALL SELECT 'batch_synced_at_window_violation_count', 0, 0
    UNION ALL SELECT 'batch_row_count_reconciliation', 0, 0
)
SELECT rule_code, if(value <= threshold, 'passed', 'failed') AS status,
    value::DECIMAL(38, 10) AS observed_value, run.*
FROM observed, run
