SELECT run.*,
    (SELECT count(*) FROM raw_observations WHERE batch_id = run.batch_id) AS raw_count,
    (SELECT count(DISTINCT source_row_hash) FROM raw_observations WHERE batch_id = run.batch_id)
        AS hash_count,
    (SELECT count(*) FROM rejected_records WHERE batch_id = run.batch_id) AS reject_count,
    (
        SELECT count(*) FROM raw_observations
        WHERE batch_id = run.batch_id
            AND (synced_at < overlap_start_synced_at OR synced_at > extraction_end_synced_at)
    ) AS outside_count
FROM ({{backlog_runs}}) AS run
