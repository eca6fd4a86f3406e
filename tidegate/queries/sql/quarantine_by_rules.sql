WITH judged AS (
    SELECT source_row_number, fingerprint AS source_row_hash,
        CASE
            WHEN fingerprint IS NULL
                THEN ['source_record_contract_validation', 'Source record failed canonical validation']
            WHEN pkid IS NULL OR order_sn IS NULL OR order_status IS NULL OR create_time IS NULL
                OR quantity IS NULL OR item_sku IS NULL
                THEN ['required_value_missing', 'A required value is missing']
            WHEN quantity <= 0 THEN ['nonpositive_quantity', 'Quantity is not positive']
        END AS broken
    FROM ({{numbered_orders}})
)
SELECT source_row_number, source_row_hash, broken[1] AS rule_code, broken[2] AS reason
FROM judged
WHERE broken IS NOT NULL
