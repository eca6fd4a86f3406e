WITH sizes AS (
    SELECT 'pkId' AS identifier_name, count(pkid) AS size FROM market_orders GROUP BY pkid
    UNION ALL SELECT 'order_sn', count(order_sn) FROM market_orders GROUP BY order_sn
    UNION ALL VALUES ('pkId', 0), ('order_sn', 0)
)
SELECT identifier_name,
    count(*) FILTER (size > 1) AS duplicated_value_count,
    sum(if(size > 1, size, 0))::BIGINT AS rows_in_duplicated_groups,
    max(size) AS largest_group_size
FROM sizes
GROUP BY 1
