SELECT batch_id, 'batch_exact_duplicate_count' AS rule_code, 'warning' AS severity,
    {{zero_verdict raw_count - hash_count}}
FROM ({{measured_backlog}})
