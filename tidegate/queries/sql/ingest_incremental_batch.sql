WITH orders AS ({{screened_orders}}),
cut AS (
    SELECT max(sync_time) AS first_end FROM orders WHERE sync_time < TIMESTAMP '2026-03-17 03:15:00'
),
raw AS (
    SELECT 'first' AS batch_id, TIMESTAMP '2026-03-17 03:15:00' AS seen_at, fingerprint, sync_time
    FROM orders, cut WHERE sync_time BETWEEN TIMESTAMP '2026-01-01' AND first_end
    UNION ALL
    SELECT 'second', TIMESTAMP '2026-05-01 02:00:00', fingerprint, sync_time
    FROM orders, cut WHERE sync_time >= first_end - INTERVAL 10 MINUTE
)
SELECT fingerprint AS source_row_hash,
    arg_min(batch_id, seen_at) AS first_seen_batch_id,
    arg_max(batch_id, seen_at) AS last_seen_batch_id,
    min(seen_at) AS first_seen_at,
    max(seen_at) AS last_seen_at,
    max(sync_time) AS synced_at,
    count(*) AS raw_count
FROM raw
WHERE fingerprint IS NOT NULL
GROUP BY 1
