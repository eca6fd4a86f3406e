WITH used AS (
    SELECT DISTINCT ON (source_name, fingerprint) * FROM ({{screened_deliveries}})
    WHERE outcome = 'loaded'
    ORDER BY received_at, delivery_id
),
late AS (
    SELECT source_name,
        epoch_us(max(sync_time) OVER (PARTITION BY source_name ORDER BY received_at, delivery_id))
            - epoch_us(sync_time) AS micros
    FROM used
)
SELECT overlap_minutes,
    count(micros) AS record_count,
    count(*) FILTER (micros > overlap_minutes * 60000000::BIGINT) AS missed_count,
    count(DISTINCT source_name) FILTER (micros > overlap_minutes * 60000000::BIGINT)
        AS affected_source_count
FROM unnest([0, 1, 5, 10, 30, 60, 360, 1440]) AS candidates(overlap_minutes) LEFT JOIN late ON true
GROUP BY 1
