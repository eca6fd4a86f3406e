WITH contract AS (
    SELECT list(column_name ORDER BY ordinal_position) AS expected FROM contract_columns
),
compared AS (
    SELECT delivery_id, given IS NOT NULL AS is_readable,
        if(is_readable, list_filter(expected, lambda k: NOT list_contains(given, k)), NULL)
            AS missing_fields,
        list_sort(list_distinct(list_filter(given, lambda k: NOT list_contains(expected, k))))
            AS unexpected_fields
    FROM (SELECT delivery_id, json_keys({{readable payload}}) AS given FROM order_feed), contract
)
SELECT * FROM compared WHERE NOT is_readable OR len(missing_fields) + len(unexpected_fields) > 0
