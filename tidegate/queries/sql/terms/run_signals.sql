SELECT event_id, logged_at::TIMESTAMP AS logged_at, event_name, body,
    body ->> 'batch_id' AS batch_id
FROM (SELECT *, {{readable field_json}} AS body FROM run_events)
WHERE event_name IN ('run_started', 'run_succeeded', 'run_failed')
    AND json_type(body, '$.batch_id') = 'VARCHAR'
