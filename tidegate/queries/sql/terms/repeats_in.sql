count(*) FILTER (holders > 1) AS violation_count,
coalesce(sum(holders - 1), 0)::BIGINT AS surplus_row_count
FROM (SELECT count(*) AS holders FROM $1)
