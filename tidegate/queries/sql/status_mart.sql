SELECT sync_day AS metric_date, coalesce(order_status, '<NULL>') AS order_status,
    count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY sync_day) AS row_share
FROM ({{timed_orders}})
GROUP BY 1, 2
