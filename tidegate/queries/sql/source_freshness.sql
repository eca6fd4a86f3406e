WITH lags AS (
    SELECT batch_id, epoch_us(extraction_started_at) - epoch_us(extraction_end_synced_at) AS micros
    FROM ({{backlog_runs}})
    WHERE extraction_end_synced_at IS NOT NULL
)
SELECT batch_id, 'source_freshness_lag_minutes' AS rule_code, 'warning' AS severity,
    if({{minutes micros}} <= 1440, 'passed', 'failed') AS status,
    {{minutes micros}} AS observed_value,
    1440::DECIMAL(38, 10) AS threshold_value,
    (status = 'failed')::BIGINT AS affected_row_count
FROM lags
