WITH used AS (
    SELECT source_name, {{sync_time sync_text}} AS sync_time
    FROM (SELECT *, {{readable payload}} ->> 'synced_at' AS sync_text FROM order_feed)
    WHERE received_at <= sync_time + INTERVAL 3 DAY
),
stepped AS (
    SELECT *, sync_time - lag(sync_time) OVER (PARTITION BY source_name ORDER BY sync_time) AS step
    FROM used
),
numbered AS (
    SELECT *,
        count(*) FILTER (step > INTERVAL 10 MINUTE)
            OVER (PARTITION BY source_name ORDER BY sync_time) AS burst
    FROM stepped
)
SELECT source_name, min(sync_time) AS burst_start, max(sync_time) AS burst_end,
    count(*) AS delivery_count
FROM numbered
GROUP BY source_name, burst
