WITH due AS (
    SELECT DISTINCT connection_id AS source_name, sync_time, fingerprint,
        fingerprint NOT IN (
            SELECT source_row_hash FROM staged_records
            UNION SELECT source_row_hash FROM ({{landed}})
        ) AS is_missing
    FROM ({{screened_orders}})
    WHERE fingerprint IS NOT NULL AND sync_time <= (
        SELECT max(committed_watermark) FROM ingest_runs AS run
        WHERE status = 'succeeded' AND run.source_name = connection_id
    )
)
SELECT source_name, sync_time::DATE AS sync_day, count(*) AS due_count,
    count(*) FILTER (is_missing) AS missing_count,
    min(sync_time) FILTER (is_missing) AS earliest_missing
FROM due
GROUP BY ALL
