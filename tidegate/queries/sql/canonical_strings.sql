WITH cells AS (SELECT *, {{nfc value}} AS canonical FROM ({{order_cells}}) WHERE value IS NOT NULL)
SELECT column_name,
    count(value) AS value_count,
    count(*) FILTER (value <> canonical) AS changed_count,
    count(DISTINCT value) AS distinct_before,
    count(DISTINCT canonical) AS distinct_after,
    coalesce(sum(length(canonical)), 0)::BIGINT AS canonical_length
FROM contract_columns LEFT JOIN cells USING (column_name)
WHERE data_type = 'nvarchar'
GROUP BY 1
