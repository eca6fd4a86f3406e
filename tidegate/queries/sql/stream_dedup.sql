WITH in_time AS (
    SELECT * FROM ({{screened_deliveries}})
    WHERE outcome = 'loaded'
    QUALIFY sync_time + INTERVAL 10 MINUTE
        >= max(sync_time) OVER (PARTITION BY source_name ORDER BY received_at, delivery_id)
)
SELECT DISTINCT ON (source_name, fingerprint)
    delivery_id, source_name, fingerprint AS source_row_hash, sync_time AS synced_at
FROM in_time
ORDER BY received_at, delivery_id
