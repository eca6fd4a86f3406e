WITH violations AS (
    SELECT 'raw_observations' AS table_name, {{bad_hashes source_row_hash}},
        count(*) FILTER (source_row_number < 1) AS positive_row_number,
        count(*) FILTER (synced_at IS NULL OR observed_at IS NULL) AS not_null
    FROM raw_observations
    UNION ALL BY NAME
    SELECT 'staged_records' AS table_name, {{bad_hashes source_row_hash}},
        count(*) FILTER (last_seen_at < first_seen_at) AS seen_order
    FROM staged_records
    UNION ALL BY NAME
    SELECT 'rejected_records' AS table_name, {{bad_hashes source_row_hash}},
        count(*) FILTER (source_row_number < 1) AS positive_row_number,
        count(*) FILTER (reason IS NULL) AS not_null
    FROM rejected_records
    UNION ALL BY NAME
    SELECT 'rule_results' AS table_name,
        count(*) FILTER (details IS NULL) AS not_null,
        count(*) FILTER (severity NOT IN ('info', 'warning', 'error')) AS known_severity,
        count(*) FILTER (status NOT IN ('passed', 'failed')) AS known_status,
        count(*) FILTER (affected_row_count < 0) AS nonnegative_affected
    FROM rule_results
    UNION ALL BY NAME
    SELECT 'schema_snapshots' AS table_name, {{bad_hashes schema_hash}},
        count(*) FILTER (column_count < 1) AS positive_column_count
    FROM schema_snapshots
)
FROM violations UNPIVOT (violation_count FOR constraint_name IN (COLUMNS(* EXCLUDE table_name)))
