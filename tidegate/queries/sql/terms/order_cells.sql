SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM market_orders)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
