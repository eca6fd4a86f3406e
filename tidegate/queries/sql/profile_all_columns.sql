SELECT column_name,
    coalesce(sum(size) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(size) FILTER (value = ''), 0)::BIGINT AS empty_count,
    count(value) AS distinct_count,
    count(value) FILTER (size = 1) AS singleton_count,
    coalesce(max(size) FILTER (value IS NOT NULL), 0) AS top_value_count
FROM contract_columns
LEFT JOIN (
    SELECT column_name, value, count(*) AS size FROM ({{order_cells}}) GROUP BY ALL
) USING (column_name)
GROUP BY 1
