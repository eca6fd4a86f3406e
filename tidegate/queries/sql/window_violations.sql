SELECT batch_id, 'batch_synced_at_window_violation_count' AS rule_code, 'error' AS severity,
    {{zero_verdict outside_count}}
FROM ({{measured_backlog}})
