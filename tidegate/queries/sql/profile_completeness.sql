SELECT count(*) AS total_rows, count(*) - count(COLUMNS('(.*)')) AS "null_\1_count"
FROM (
    SELECT pkid AS pk_id, order_sn, order_status, create_time, quantity, item_sku, synced_at
    FROM market_orders
)
