SELECT *, sync_time::DATE AS sync_day
FROM (SELECT *, {{sync_time synced_at}} AS sync_time FROM market_orders)
WHERE sync_time IS NOT NULL
