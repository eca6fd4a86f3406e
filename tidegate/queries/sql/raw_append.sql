SELECT source_row_number, fingerprint AS source_row_hash, sync_time AS synced_at,
    'full-extract/' || source_row_number AS ingestion_id
FROM ({{numbered_orders}})
WHERE fingerprint IS NOT NULL
