WITH orders AS (
    SELECT *,
        if({{well_formed create_time}}, create_time, NULL) AS created,
        if({{well_formed update_time}}, update_time, NULL) AS updated,
        if({{well_formed synced_at}}, synced_at, NULL) AS synced
    FROM market_orders
)
SELECT count(*) AS total_rows,
    count(DISTINCT pkid) AS distinct_pk_id_count,
    count(DISTINCT order_sn) AS distinct_order_sn_count,
    count(*) - count(update_time) AS null_update_time_count,
    count(DISTINCT updated) AS distinct_update_time_count,
    count(*) - count(synced_at) AS null_synced_at_count,
    count(DISTINCT synced) AS distinct_synced_at_count,
    min(created) AS min_create_time,
    max(created) AS max_create_time,
    min(synced) AS min_synced_at,
    max(synced) AS max_synced_at,
    count(*) FILTER (synced < created) AS synced_before_create_count
FROM orders
