WITH live AS (
    SELECT source_name, max(captured_at)::TIMESTAMP AS captured_at FROM source_columns GROUP BY 1
),
drift AS (
    SELECT source_name, count(DISTINCT ordinal_position) AS drifted_position_count
    FROM live LEFT JOIN ({{schema_drift}}) USING (source_name, captured_at)
    GROUP BY 1
),
contents AS (
    SELECT connection_id AS source_name, count(fingerprint) AS valid_count, max(sync_time) AS newest
    FROM ({{screened_orders}})
    GROUP BY 1
),
judged AS (
    SELECT *,
        CASE
            WHEN drifted_position_count > 0 THEN 'schema_drift'
            WHEN newest IS NULL THEN 'empty_source'
        END AS failure
    FROM drift LEFT JOIN contents USING (source_name)
)
SELECT source_name, drifted_position_count, if(failure IS NULL, 'succeeded', 'failed') AS status,
    failure,
    if(failure IS NULL, valid_count, NULL) AS loaded_count,
    if(failure IS NULL, newest, NULL) AS committed_watermark
FROM judged
