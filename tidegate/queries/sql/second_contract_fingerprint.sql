WITH spelled AS (
    SELECT event_id, user_id, strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') || '0' AS ts_text,
        {{nfc event_type}} AS event_type, {{nfc props}} AS props
    FROM events
)
SELECT event_id, ts_text,
    sha256('[' || concat_ws(
        ',',
        '"events:v1"',
        event_id,
        coalesce('"' || ts_text || '"', 'null'),
        coalesce(user_id::VARCHAR, 'null'),
        coalesce({{json_string event_type}}, 'null'),
        coalesce({{json_string props}}, 'null')
    ) || ']') AS source_row_hash
FROM spelled
