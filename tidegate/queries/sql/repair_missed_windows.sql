-- All columns but batch_id, which is new on each run.
WITH orders AS MATERIALIZED ({{screened_orders}}),
existing AS (
    SELECT source_row_hash FROM staged_records UNION SELECT source_row_hash FROM ({{landed}})
),
windows AS (
    SELECT source_name, min(sync_time) AS window_start, max(sync_time) AS window_end,
        committed_watermark
    FROM orders JOIN ({{latest_watermark}}) ON source_name = connection_id
    WHERE sync_time <= committed_watermark AND fingerprint IS NOT NULL
        AND fingerprint NOT IN (SELECT source_row_hash FROM existing)
    GROUP BY ALL
)
SELECT source_name, window_start, window_end,
    count(*) AS extracted_count,
    count(fingerprint) AS loaded_count,
    count(failed_columns) AS rejected_count,
    count(DISTINCT fingerprint) - count(DISTINCT source_row_hash) AS inserted_count,
    count(DISTINCT source_row_hash) AS updated_count,
    committed_watermark AS source_watermark
FROM windows
JOIN orders ON connection_id = source_name AND sync_time BETWEEN window_start AND window_end
LEFT JOIN existing ON source_row_hash = fingerprint
GROUP BY ALL
