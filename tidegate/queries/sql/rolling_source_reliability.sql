WITH runs AS (
    SELECT *, extraction_started_at::DATE AS run_date, status = 'succeeded' AS is_success
    FROM ingest_runs
),
calendar AS (
    SELECT source_name, min(run_date) AS first_date,
        unnest(generate_series(min(run_date), (SELECT max(run_date) FROM runs),
            INTERVAL 1 DAY))::DATE
            AS metric_date
    FROM runs
    GROUP BY 1
)
SELECT source_name, metric_date,
    count(*) FILTER (run_date > metric_date - 7) AS run_count_7d,
    count(*) FILTER (run_date > metric_date - 7 AND is_success) AS succeeded_count_7d,
    least(7, metric_date - first_date + 1)
        - count(DISTINCT run_date) FILTER (run_date > metric_date - 7 AND is_success)
            AS missed_days_7d,
    (max(committed_watermark) FILTER (is_success))::TIMESTAMP AS watermark
FROM calendar JOIN runs USING (source_name)
WHERE run_date <= metric_date
GROUP BY source_name, metric_date, first_date
