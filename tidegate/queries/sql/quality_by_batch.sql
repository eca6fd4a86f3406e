SELECT batch_id, count(*) AS result_count,
    count(*) FILTER (status = 'failed') AS failed_quality_rule_count,
    count(*) FILTER (status = 'failed' AND severity = 'warning') AS warning_quality_failure_count,
    count(*) FILTER (status = 'failed' AND severity = 'error') AS error_quality_failure_count,
    error_quality_failure_count > 0 AS is_blocked
FROM rule_results
GROUP BY 1
