WITH windows AS ({{extraction_window}}),
existing AS (
    SELECT source_row_hash FROM staged_records UNION SELECT source_row_hash FROM ({{landed}})
),
batches AS (
    SELECT source_name,
        max(window_end) AS committed_watermark,
        count(*) AS extracted_count,
        count(fingerprint) AS loaded_count,
        count(failed_columns) AS rejected_count,
        count(DISTINCT fingerprint) - count(DISTINCT source_row_hash) AS inserted_count,
        count(DISTINCT source_row_hash) AS updated_count
    FROM windows
    JOIN ({{screened_orders}}) ON connection_id = source_name
    LEFT JOIN existing ON source_row_hash = fingerprint
    WHERE verdict IN ('first_run', 'incremental')
        AND (sync_time >= window_start OR (synced_at IS NOT NULL AND sync_time IS NULL))
    GROUP BY 1
)
SELECT source_name, if(verdict IN ('first_run', 'incremental'), 'succeeded', verdict) AS outcome,
    batches.* EXCLUDE source_name
FROM windows LEFT JOIN batches USING (source_name)
