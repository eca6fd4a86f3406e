WITH gaps AS (
    SELECT source_name,
        (max(extraction_end_synced_at) OVER (
            PARTITION BY source_name ORDER BY overlap_start_synced_at
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ))::TIMESTAMP AS gap_start,
        overlap_start_synced_at::TIMESTAMP AS gap_end
    FROM ingest_runs
    WHERE status = 'succeeded' AND overlap_start_synced_at <= extraction_end_synced_at
    QUALIFY gap_start < gap_end
)
SELECT gaps.*, count(sync_time) AS source_row_count
FROM gaps LEFT JOIN ({{timed_orders}})
    ON connection_id = source_name AND gap_start < sync_time AND sync_time < gap_end
GROUP BY ALL
