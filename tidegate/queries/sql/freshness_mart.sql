WITH checks AS (
    SELECT DISTINCT ON (batch_id) batch_id, status = 'failed' AS is_stale, observed_value
    FROM rule_results
    WHERE rule_code = 'source_freshness_lag_minutes'
    ORDER BY result_id DESC
)
SELECT extraction_started_at::DATE AS metric_date, source_name, count(*) AS check_count,
    count(*) FILTER (is_stale) AS stale_count,
    min(observed_value) AS min_lag_minutes,
    max(observed_value) AS max_lag_minutes,
    avg(observed_value) AS mean_lag_minutes
FROM checks JOIN ingest_runs USING (batch_id)
GROUP BY ALL
