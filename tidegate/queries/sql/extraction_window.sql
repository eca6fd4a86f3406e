WITH newest AS (
    SELECT connection_id AS source_name, max({{sync_time synced_at}}) AS window_end
    FROM market_orders GROUP BY 1
),
reached AS (
    SELECT source_name,
        (max(committed_watermark) FILTER (status = 'succeeded'))::TIMESTAMP AS committed_watermark
    FROM ingest_runs GROUP BY 1
)
SELECT source_name, committed_watermark,
    coalesce(committed_watermark - INTERVAL 10 MINUTE, TIMESTAMP '2026-01-01') AS window_start,
    window_end,
    CASE
        WHEN window_end IS NULL THEN 'empty_source'
        WHEN window_start > window_end THEN 'reversed_window'
        WHEN committed_watermark IS NULL THEN 'first_run'
        ELSE 'incremental'
    END AS verdict
FROM newest FULL JOIN reached USING (source_name)
