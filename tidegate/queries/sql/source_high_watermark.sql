SELECT connection_id AS source_name, max({{sync_time synced_at}}) AS high_watermark
FROM market_orders
GROUP BY 1
