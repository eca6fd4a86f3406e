WITH logged AS (
    SELECT *, {{readable field_json}} AS body FROM run_events WHERE regexp_matches(event_name, '\S')
),
kept AS (
    SELECT event_id, member.key, member.type = 'VARCHAR' AS is_text,
        if(
            is_text,
            member.value ->> '$',
            regexp_extract(body, '"' || member.key || '":\s*([^,}\s]+)', 1)
        ) AS value
    FROM logged, json_each(body) AS member
    WHERE member.type <> 'NULL' AND member.key IN (
        'batch_id', 'source_name', 'error_type', 'window_start', 'window_end',
        'schema_column_count',
        'extracted_count', 'loaded_count', 'duplicate_count', 'rejected_count',
        'quality_warning_count', 'duration_seconds'
    )
),
members AS (
    SELECT * FROM kept
    UNION ALL SELECT event_id, 'event', true, event_name FROM logged
    UNION ALL SELECT event_id, 'level', true, log_level FROM logged
    UNION ALL SELECT event_id, 'timestamp', true, {{iso_text logged_at}} FROM logged
)
SELECT event_id,
    '{' || string_agg('"' || key || '":' || if(is_text, {{json_string value}}, value),
        ',' ORDER BY key)
        || '}' AS line,
    (coalesce(len(list_distinct(json_keys(body))), 0) - (count(*) - 3))::INT AS dropped_field_count
FROM members JOIN logged USING (event_id)
GROUP BY event_id, body
