SELECT source_row_hash,
    first(batch_id ORDER BY place) AS first_seen_batch_id,
    last(batch_id ORDER BY place) AS last_seen_batch_id,
    min(seen_at) AS first_seen_at,
    max(seen_at) AS last_seen_at,
    last(synced_at ORDER BY place)::TIMESTAMP AS synced_at,
    last(source_record.item_name ORDER BY place) AS item_name,
    count(*) AS observation_count,
    count(DISTINCT batch_id) AS batch_count
FROM ({{landed}})
GROUP BY 1
