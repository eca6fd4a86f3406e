SELECT source_name, date_trunc('hour', received_at) AS hour_start,
    count(*) AS delivery_count,
    count(*) FILTER (outcome <> 'loaded') AS invalid_count,
    count(*) FILTER (received_at > sync_time + INTERVAL 10 MINUTE) AS late_count,
    max(sync_time) AS max_synced_at
FROM ({{screened_deliveries}})
GROUP BY ALL
