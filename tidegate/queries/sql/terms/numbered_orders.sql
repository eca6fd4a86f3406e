SELECT *,
    row_number() OVER (
        ORDER BY synced_at NULLS FIRST, pkid NULLS FIRST, order_sn NULLS FIRST, item_id NULLS FIRST,
            model_id NULLS FIRST, failed_columns NULLS FIRST, fingerprint
    ) AS source_row_number
FROM ({{screened_orders}})
