WITH cells AS (
    SELECT connection_id, column_name, value, {{well_formed value}} AS is_valid,
        regexp_full_match(value, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{7}') AS has_shape
    FROM market_orders
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        create_time, pay_time, shipped_time, completed_time, synced_at, cancel_time, ship_by_date,
        update_time
    ))
)
SELECT connection_id, column_name,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (NOT has_shape) AS bad_shape_count,
    count(*) FILTER (has_shape AND NOT is_valid) AS impossible_count,
    count(*) FILTER (is_valid) AS valid_count
FROM cells
GROUP BY ALL
