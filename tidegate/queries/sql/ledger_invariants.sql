WITH runs AS (
    SELECT *, [extracted_count, loaded_count, duplicate_count, rejected_count] AS counts
    FROM ingest_runs
),
violations AS (
    SELECT count(*) FILTER (status NOT IN ('running', 'succeeded', 'failed')) AS known_status,
        count(*) FILTER (extraction_ended_at < extraction_started_at) AS time_order,
        count(*) FILTER (list_min(counts) < 0) AS nonnegative_counts,
        count(*) FILTER (
            list_count(counts) IN (1, 2, 3) OR extracted_count <> list_sum(counts[2:])
        ) AS reconciled_counts,
        count(committed_watermark) FILTER (status <> 'succeeded') AS watermark_only_on_success,
        count(*) FILTER (
            status = 'succeeded'
            AND (extraction_ended_at IS NULL OR committed_watermark IS NULL
                OR extracted_count IS NULL)
        ) AS success_complete,
        count(*) FILTER (hash_contract_version <= 0) AS positive_version
    FROM runs
)
FROM violations UNPIVOT (violation_count FOR constraint_name IN (COLUMNS(*)))
