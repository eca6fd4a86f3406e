SELECT 'ingest_runs' AS table_name, {{repeats_in ingest_runs GROUP BY batch_id}}
UNION ALL
SELECT 'staged_records', {{repeats_in staged_records GROUP BY source_row_hash}}
UNION ALL
SELECT 'raw_observations', {{repeats_in raw_observations GROUP BY batch_id, source_row_number}}
UNION ALL
SELECT 'rejected_records', {{repeats_in rejected_records GROUP BY batch_id, source_row_number}}
UNION ALL
SELECT 'rule_results', {{repeats_in rule_results GROUP BY batch_id, rule_code}}
UNION ALL
SELECT 'schema_snapshots',
    {{repeats_in schema_snapshots GROUP BY batch_id, source_schema, source_table}}
