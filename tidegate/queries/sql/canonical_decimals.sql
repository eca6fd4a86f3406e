WITH numbers AS (
    SELECT delivery_id, column_name,
        CASE
            WHEN member.type = 'VARCHAR'
                AND regexp_full_match(member.value ->> '$', '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(member.value ->> '$' AS DECIMAL(36, 18))
        END AS number
    FROM order_feed, json_each({{readable payload}}) AS member, contract_columns
    WHERE member.key = column_name AND data_type = 'decimal' AND member.type <> 'NULL'
)
SELECT delivery_id, column_name, number IS NOT NULL AS is_valid,
    rtrim(rtrim(number::VARCHAR, '0'), '.') AS canonical_value
FROM numbers
