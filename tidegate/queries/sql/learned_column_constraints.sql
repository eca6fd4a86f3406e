WITH valid AS (
    SELECT sync_time < DATE '2026-04-01' AS is_training, COLUMNS(*)::VARCHAR
    FROM ({{screened_orders}})
    WHERE fingerprint IS NOT NULL
),
cells AS (
    SELECT *, if(data_type IN ('int', 'decimal'), value, NULL)::DECIMAL(19, 3) AS number
    FROM (
        FROM valid UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE is_training)))
    )
    JOIN contract_columns USING (column_name)
),
learned AS (
    SELECT column_name, 'not_null' AS kind
    FROM cells WHERE is_training GROUP BY 1 HAVING count(value) = count(*)
    UNION ALL BY NAME
    SELECT column_name, 'range' AS kind, min(number) AS lower_bound, max(number) AS upper_bound
    FROM cells WHERE is_training AND number IS NOT NULL GROUP BY 1
    UNION ALL BY NAME
    SELECT column_name, 'allowed_values' AS kind, list(DISTINCT value) AS allowed
    FROM cells
    WHERE is_training AND data_type = 'nvarchar' AND NOT is_sensitive AND value IS NOT NULL
    GROUP BY 1 HAVING count(DISTINCT value) <= 20
)
SELECT column_name, kind, lower_bound, upper_bound, len(allowed)::INT AS allowed_count,
    count(*) FILTER (NOT is_training AND CASE kind
        WHEN 'not_null' THEN value IS NULL
        WHEN 'range' THEN number NOT BETWEEN lower_bound AND upper_bound
        ELSE value IS NOT NULL AND NOT list_contains(allowed, value)
    END) AS violation_count
FROM learned JOIN cells USING (column_name)
GROUP BY ALL
