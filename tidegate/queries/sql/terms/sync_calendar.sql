SELECT unnest(generate_series(min(sync_day), max(sync_day), INTERVAL 1 DAY))::DATE AS metric_date
FROM ({{timed_orders}})
