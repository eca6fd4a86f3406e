SELECT '$1' AS candidate,
    coalesce(sum(size), 0)::BIGINT AS row_count,
    count(*) AS distinct_count,
    coalesce(sum(size) FILTER (list_count(combination) < len(combination)), 0)::BIGINT
        AS null_row_count,
    coalesce(max(size), 0) AS largest_group_size,
    distinct_count = row_count AND null_row_count = 0 AS is_key
FROM (SELECT [$1] AS combination, count(*) AS size FROM market_orders GROUP BY 1)
