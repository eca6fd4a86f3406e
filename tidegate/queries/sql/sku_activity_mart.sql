SELECT sync_day AS metric_date, item_sku, count(*) AS row_count,
    count(*) FILTER (order_status = 'CANCELLED') AS cancelled_row_count,
    count(DISTINCT model_sku) AS model_sku_count,
    rank() OVER (PARTITION BY sync_day ORDER BY count(*) DESC) AS activity_rank
FROM ({{timed_orders}})
WHERE item_sku IS NOT NULL
GROUP BY 1, 2
