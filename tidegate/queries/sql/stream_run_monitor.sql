WITH signals AS ({{run_signals}}),
starts AS (
    SELECT batch_id, min(logged_at) AS started_at
    FROM signals WHERE event_name = 'run_started' GROUP BY 1
)
SELECT DISTINCT ON (starts.batch_id) starts.batch_id, started_at, logged_at AS closed_at,
    coalesce(replace(event_name, 'run_', ''), 'timed_out') AS verdict
FROM starts
LEFT JOIN (SELECT * FROM signals WHERE event_name <> 'run_started') AS closers
    ON closers.batch_id = starts.batch_id
    AND logged_at BETWEEN started_at AND started_at + INTERVAL 90 MINUTE
ORDER BY logged_at, event_id
