WITH fields AS (
    SELECT source_name, column_name, json_extract(body, '$.' || column_name)::VARCHAR AS literal
    FROM (SELECT source_name, {{readable payload}} AS body FROM order_feed), contract_columns
    WHERE body IS NOT NULL AND data_type = 'int'
)
SELECT source_name, column_name,
    count(*) FILTER (literal IS NULL) AS missing_count,
    count(*) FILTER (literal = 'null') AS null_count,
    count(*) FILTER (regexp_full_match(literal, '-?\d+')) AS valid_count,
    count(*) FILTER (NOT regexp_full_match(literal, '-?\d+|null')) AS invalid_count
FROM fields
GROUP BY ALL
