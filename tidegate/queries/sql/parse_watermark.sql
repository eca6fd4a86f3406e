WITH texts AS (
    SELECT delivery_id, body ->> 'synced_at' AS sync_text
    FROM (SELECT delivery_id, {{readable payload}} AS body FROM order_feed)
    WHERE body IS NOT NULL
),
parsed AS (
    SELECT delivery_id,
        CASE
            WHEN regexp_full_match(sync_text,
                '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
                AND sync_text >= '0001'
            THEN try_cast(left(sync_text, 26) AS TIMESTAMP)
        END AS synced_at
    FROM texts
)
SELECT delivery_id, synced_at IS NOT NULL AS is_valid, synced_at FROM parsed
