SELECT 'raw_observations' AS table_name, 'batch_id' AS column_name, {{orphans_in raw_observations}}
UNION ALL SELECT 'rejected_records', 'batch_id', {{orphans_in rejected_records}}
UNION ALL SELECT 'rule_results', 'batch_id', {{orphans_in rule_results}}
UNION ALL SELECT 'schema_snapshots', 'batch_id', {{orphans_in schema_snapshots}}
UNION ALL
SELECT 'staged_records', 'first_seen_batch_id',
    {{orphans_in (SELECT first_seen_batch_id AS batch_id FROM staged_records)}}
UNION ALL
SELECT 'staged_records', 'last_seen_batch_id',
    {{orphans_in (SELECT last_seen_batch_id AS batch_id FROM staged_records)}}
