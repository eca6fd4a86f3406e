WITH subsets AS (
    SELECT mask, list_transform(range(8), lambda place: (mask >> place) & 1 = 1) AS chosen
    FROM range(1, 256) AS masks(mask)
),
near_keys AS (
    SELECT mask, chosen, count(*) AS row_count,
        count(DISTINCT list_where(
            [pkid, order_sn, item_id, model_id, item_sku, model_sku, create_time, synced_at], chosen
        )) AS distinct_count
    FROM subsets, market_orders
    GROUP BY ALL
    HAVING 100 * distinct_count >= 95 * row_count
)
SELECT
    array_to_string(list_where(
        ['pkid', 'order_sn', 'item_id', 'model_id', 'item_sku', 'model_sku', 'create_time',
            'synced_at'],
        chosen
    ), ',') AS key_columns,
    bit_count(mask)::INT AS column_count, distinct_count, row_count
FROM near_keys AS outer_key
WHERE NOT EXISTS (FROM near_keys WHERE mask <> outer_key.mask AND mask & outer_key.mask = mask)
