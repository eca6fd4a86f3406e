WITH orders AS (SELECT pkid, fingerprint, sync_time FROM ({{screened_orders}})),
starts(started_at) AS (
    VALUES (TIMESTAMP '2026-04-24 02:00:00'), (TIMESTAMP '2026-04-25 02:00:00'),
        (TIMESTAMP '2026-05-01 02:00:00')
),
runs AS (
    SELECT started_at, window_end,
        coalesce(lag(window_end) OVER (ORDER BY started_at) - INTERVAL 10 MINUTE,
            TIMESTAMP '2026-01-01')
            AS window_start
    FROM (
        SELECT started_at, max(sync_time) AS window_end
        FROM starts JOIN orders ON sync_time < started_at GROUP BY 1
    )
),
extracted AS (
    SELECT *, count(DISTINCT fingerprint) OVER (PARTITION BY pkid ORDER BY started_at)
        AS contents_so_far
    FROM runs JOIN orders ON sync_time BETWEEN window_start AND window_end
)
SELECT started_at::DATE AS metric_date,
    count(DISTINCT started_at) AS run_count,
    count(*) AS extracted_record_count,
    count(fingerprint) AS loaded_record_count,
    count(*) - count(fingerprint) AS rejected_record_count,
    (count(fingerprint) > count(DISTINCT fingerprint))::BIGINT
        + bool_or(pkid IS NOT NULL AND fingerprint IS NOT NULL AND contents_so_far > 1)::BIGINT
        + bool_or(started_at > window_end + INTERVAL 1440 MINUTE)::BIGINT
        AS warning_quality_failure_count,
    max(window_end) AS latest_committed_watermark
FROM extracted
WHERE started_at >= DATE '2026-04-25'
GROUP BY 1
ORDER BY 1 DESC
