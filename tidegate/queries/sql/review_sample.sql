SELECT *, (row_number() OVER (stratum ORDER BY source_row_hash))::INT AS sample_rank,
    count(*) OVER stratum AS stratum_size
FROM (
    SELECT source_row_hash, standardized_record.connection_id, standardized_record.order_status
    FROM staged_records
)
WINDOW stratum AS (PARTITION BY connection_id, order_status)
QUALIFY sample_rank <= 5
