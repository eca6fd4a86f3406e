WITH cells AS (
    SELECT *, length(regexp_replace(value, '[\x{10000}-\x{10FFFF}]', '..', 'g')) AS units,
        true AS is_cell
    FROM ({{order_cells}})
)
SELECT column_name,
    count(is_cell) FILTER (value IS NULL AND NOT is_nullable) AS null_violation_count,
    count(*) FILTER (data_type = 'nvarchar' AND units > nullif(character_maximum_length, -1))
        AS too_long_count,
    (max(units) FILTER (data_type = 'nvarchar'))::INT AS max_length
FROM contract_columns LEFT JOIN cells USING (column_name)
GROUP BY 1
