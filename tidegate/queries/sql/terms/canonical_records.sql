-- Validity and fingerprints of the records in $1(id, column_name, value).
WITH spelled AS (
    SELECT id, ordinal_position, column_name, value,
        CASE
            WHEN data_type = 'decimal' THEN CASE
                WHEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN rtrim(rtrim(try_cast(value AS DECIMAL(36, 18))::VARCHAR, '0'), '.')
            END
            WHEN data_type = 'datetime2' THEN if({{well_formed value}}, value, NULL)
            ELSE {{nfc value}}
        END AS canonical,
        data_type
    FROM $1 JOIN contract_columns USING (column_name)
),
items AS (
    SELECT *, coalesce(if(data_type = 'int', canonical, {{json_string canonical}}), 'null') AS item
    FROM spelled
),
joined AS (
    SELECT id,
        string_agg(column_name, ',' ORDER BY ordinal_position)
            FILTER (canonical IS NULL AND (value IS NOT NULL OR column_name = 'synced_at'))
            AS failed_columns,
        '["market_orders:v1",' || string_agg(item, ',' ORDER BY ordinal_position) || ']'
            AS canonical_json,
        string_agg(item, ',' ORDER BY ordinal_position) FILTER (column_name <> 'synced_at')
            AS timeless_items,
        max(canonical) FILTER (column_name = 'synced_at') AS sync_text,
        max(canonical) FILTER (column_name = 'pkid') AS canonical_pkid
    FROM items
    GROUP BY id
)
SELECT id, failed_columns, canonical_json, canonical_pkid,
    if(failed_columns IS NULL, sha256(canonical_json), NULL) AS fingerprint,
    if(failed_columns IS NULL, sha256('["market_orders:v2",' || timeless_items || ']'), NULL)
        AS fingerprint_v2,
    left(sync_text, 26)::TIMESTAMP AS sync_time
FROM joined
