WITH counts AS (
    SELECT connection_id, sync_day, order_status, count(*) AS row_count,
        min(sync_day) OVER (PARTITION BY connection_id, order_status) AS first_day
    FROM ({{timed_orders}})
    GROUP BY 1, 2, 3
),
days AS (
    SELECT connection_id, sync_day AS metric_date,
        lag(sync_day) OVER (PARTITION BY connection_id ORDER BY sync_day) AS day_before
    FROM (SELECT DISTINCT connection_id, sync_day FROM counts)
    QUALIFY day_before IS NOT NULL
)
SELECT connection_id, metric_date, order_status,
    CASE
        WHEN sync_day = day_before THEN 'disappeared'
        WHEN sync_day = first_day THEN 'new'
        ELSE 'returned'
    END AS change,
    row_count
FROM days JOIN counts USING (connection_id)
WHERE sync_day IN (metric_date, day_before) AND order_status IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY connection_id, metric_date, order_status) = 1
