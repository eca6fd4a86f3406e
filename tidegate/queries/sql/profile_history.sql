WITH records AS (SELECT batch_id, ingestion_id, source_record.* FROM raw_observations)
SELECT batch_id, extraction_started_at::TIMESTAMP AS profiled_at, 1 AS query_version,
    count(ingestion_id) AS total_rows,
    count(DISTINCT pkid) AS distinct_pk_id_count,
    count(DISTINCT order_status) AS distinct_status_count,
    count(ingestion_id) - count(update_time) AS null_update_time_count,
    count(*) FILTER (escrow_amount < 0) AS negative_escrow_amount_count,
    count(*) FILTER (shipped_time < pay_time AND {{well_formed shipped_time}}
        AND {{well_formed pay_time}})
        AS shipped_before_pay_count,
    max({{sync_time synced_at}}) AS max_synced_at
FROM ({{backlog_runs}}) LEFT JOIN records USING (batch_id)
WHERE status = 'succeeded'
GROUP BY 1, 2
