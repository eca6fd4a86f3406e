SELECT coalesce(label, '<NULL>') AS order_status, row_count
FROM (SELECT order_status AS label, count(*) AS row_count FROM market_orders GROUP BY 1)
ORDER BY 2 DESC, 1
