WITH orders AS (
    SELECT pkid, fingerprint, sync_time FROM ({{screened_orders}}) WHERE sync_time IS NOT NULL
),
batches AS (
    SELECT batch_date,
        coalesce(lag(window_end) OVER (ORDER BY batch_date) - INTERVAL 10 MINUTE, batch_date)
            AS window_start,
        window_end
    FROM (SELECT sync_time::DATE AS batch_date, max(sync_time) AS window_end FROM orders GROUP BY 1)
),
extracted AS (
    SELECT *, min(batch_date) OVER (PARTITION BY fingerprint) AS first_date,
        count(DISTINCT fingerprint) OVER (PARTITION BY pkid ORDER BY batch_date) AS contents_so_far
    FROM batches JOIN orders ON sync_time BETWEEN window_start AND window_end
)
SELECT batch_date, window_start, window_end,
    count(*) AS extracted_count,
    count(fingerprint) AS loaded_count,
    count(*) - count(fingerprint) AS rejected_count,
    count(DISTINCT fingerprint) FILTER (first_date = batch_date) AS new_content_count,
    count(fingerprint) - count(DISTINCT fingerprint) AS exact_duplicate_count,
    count(DISTINCT pkid) FILTER (fingerprint IS NOT NULL AND contents_so_far > 1) AS collision_count
FROM extracted
GROUP BY ALL
