WITH active AS (
    SELECT source_name, batch_id, extraction_started_at::TIMESTAMP AS began,
        coalesce(extraction_ended_at::TIMESTAMP, began + INTERVAL 90 MINUTE) AS ended
    FROM ingest_runs
)
SELECT earlier.batch_id AS earlier_batch_id, later.batch_id AS later_batch_id, source_name,
    later.began AS overlap_start, least(earlier.ended, later.ended) AS overlap_end
FROM active AS earlier JOIN active AS later USING (source_name)
WHERE (earlier.began, earlier.batch_id) < (later.began, later.batch_id)
    AND overlap_start < overlap_end
