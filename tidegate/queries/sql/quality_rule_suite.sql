WITH verdicts AS (
    SELECT * FROM ({{exact_duplicates}})
    UNION ALL SELECT * FROM ({{identifier_collisions}})
    UNION ALL SELECT * FROM ({{source_freshness}})
    UNION ALL SELECT * FROM ({{window_violations}})
    UNION ALL SELECT * EXCLUDE accounted_count FROM ({{row_reconciliation}})
)
SELECT verdicts.*,
    CASE rule_code
        WHEN 'batch_exact_duplicate_count' THEN json_object(
            'duplicate_definition',
            'raw rows of the batch minus their distinct source_row_hash values'
        )
        WHEN 'masked_pkid_collision_count' THEN json_object(
            'collision_definition', 'identifiers of the batch with more than one hash in staging',
            'identifiers_included', false
        )
        WHEN 'source_freshness_lag_minutes' THEN json_object(
            'extraction_started_at', {{iso_text extraction_started_at}},
            'source_max_synced_at', {{iso_text extraction_end_synced_at}}
        )
        WHEN 'batch_synced_at_window_violation_count' THEN json_object(
            'valid_range', 'overlap_start_synced_at <= synced_at <= extraction_end_synced_at'
        )
        ELSE json_object(
            'extracted_count', extracted_count,
            'loaded_count', raw_count,
            'duplicate_count', coalesce(duplicate_count, 0),
            'rejected_count', reject_count,
            'accounted_count', raw_count + reject_count + coalesce(duplicate_count, 0)
        )
    END::VARCHAR AS details
FROM verdicts JOIN ({{measured_backlog}}) AS run USING (batch_id)
WHERE run.status = 'succeeded'
