SELECT fingerprint AS source_row_hash, sync_time AS synced_at,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at,
    count(*) AS raw_count
FROM ({{screened_deliveries}})
WHERE outcome = 'loaded'
GROUP BY ALL
