SELECT count(*) AS distinct_synced_at_count, min(size) AS min_rows_per_synced_at,
    max(size) AS max_rows_per_synced_at, avg(size) AS avg_rows_per_synced_at
FROM (SELECT count(*) AS size FROM ({{timed_orders}}) GROUP BY synced_at)
