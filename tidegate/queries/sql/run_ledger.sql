WITH signals AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY logged_at, event_id) AS place,
        count(*) OVER (PARTITION BY batch_id) AS event_count,
        {{count_field extracted_count}} AS extracted,
        {{count_field loaded_count}} + {{count_field duplicate_count}}
            + {{count_field rejected_count}}
            AS accounted
    FROM ({{run_signals}})
),
openings AS (
    SELECT DISTINCT ON (batch_id) * FROM signals WHERE event_name = 'run_started' ORDER BY place
)
SELECT DISTINCT ON (opening.batch_id) opening.batch_id,
    if(json_type(opening.body, '$.source_name') = 'VARCHAR', opening.body ->> 'source_name', NULL)
        AS source_name,
    coalesce(replace(closing.event_name, 'run_', ''), 'running') AS status,
    opening.logged_at AS started_at,
    closing.logged_at AS ended_at,
    if(status = 'succeeded', try_cast(opening.body ->> 'window_end' AS TIMESTAMPTZ),
        NULL)::TIMESTAMP
        AS committed_watermark,
    if(status = 'succeeded', closing.extracted, NULL)::BIGINT AS extracted_count,
    opening.event_count - if(status = 'running', 1, 2) AS refused_event_count
FROM openings AS opening
LEFT JOIN (
    SELECT * FROM signals
    WHERE event_name = 'run_failed' OR (event_name = 'run_succeeded' AND extracted = accounted)
) AS closing ON closing.batch_id = opening.batch_id AND closing.place > opening.place
ORDER BY closing.place
