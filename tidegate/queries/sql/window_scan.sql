WITH scanned AS (
    SELECT row_number() OVER () AS id, {{sync_time synced_at}} AS sync_time, COLUMNS(*)::VARCHAR
    FROM market_orders
    WHERE sync_time BETWEEN TIMESTAMP '2026-03-10' AND TIMESTAMP '2026-03-20'
),
members AS (
    SELECT id, sync_time, ordinal_position,
        '"' || column_name || '":'
            || coalesce(if(data_type = 'int', value, {{json_string value}}), 'null')
            AS member
    FROM (
        FROM scanned
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id, sync_time))))
    )
    JOIN contract_columns USING (column_name)
)
SELECT sync_time AS synced_at,
    '{' || string_agg(member, ',' ORDER BY ordinal_position) || '}' AS source_record
FROM members
GROUP BY id, sync_time
