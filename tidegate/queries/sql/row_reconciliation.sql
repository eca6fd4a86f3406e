SELECT batch_id, 'batch_row_count_reconciliation' AS rule_code, 'error' AS severity,
    {{zero_verdict extracted_count - accounted_count}},
    accounted_count
FROM (
    SELECT *, raw_count + reject_count + coalesce(duplicate_count, 0) AS accounted_count
    FROM ({{measured_backlog}})
)
WHERE extracted_count >= 0 AND coalesce(duplicate_count, 0) >= 0
