WITH runs AS (
    SELECT *, status = 'succeeded' AS is_success,
        count(*) FILTER (status = 'succeeded') OVER in_order AS successes_so_far,
        lead(extraction_started_at) OVER in_order AS next_start
    FROM ingest_runs
    WINDOW in_order AS (PARTITION BY source_name ORDER BY extraction_started_at, batch_id)
)
SELECT first(batch_id ORDER BY extraction_started_at, batch_id) AS first_batch_id, source_name,
    min(extraction_started_at)::TIMESTAMP AS started_at,
    count(*) AS attempt_count,
    count(*) >= 4 AS retries_exhausted,
    last(next_start ORDER BY extraction_started_at, batch_id)::TIMESTAMP AS recovered_at
FROM runs
WHERE NOT is_success
GROUP BY source_name, successes_so_far
