SELECT source_row_hash,
    coalesce(known.first_seen_batch_id, seen.first_seen_batch_id) AS first_seen_batch_id,
    coalesce(seen.last_seen_batch_id, known.last_seen_batch_id) AS last_seen_batch_id,
    coalesce(known.first_seen_at::TIMESTAMP, seen.first_seen_at) AS first_seen_at,
    coalesce(seen.last_seen_at, known.last_seen_at::TIMESTAMP) AS last_seen_at,
    if(batch_count IS NULL, known.synced_at::TIMESTAMP, seen.synced_at) AS synced_at,
    if(batch_count IS NULL, standardized_record.item_name, seen.item_name) AS item_name,
    CASE
        WHEN batch_count IS NULL THEN 'unchanged'
        WHEN known.first_seen_at IS NULL THEN 'inserted'
        ELSE 'updated'
    END AS action
FROM staged_records AS known FULL JOIN ({{staging_rebuild}}) AS seen USING (source_row_hash)
