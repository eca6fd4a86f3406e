WITH amounts AS (
    SELECT measure, date_trunc('week', sync_day)::DATE AS week_start, amount
    FROM ({{timed_orders}})
    UNPIVOT (amount FOR measure IN (
        original_price, total_order_value, buyer_total_amount, commission_fee, escrow_amount
    ))
),
compared AS (
    SELECT *, true AS is_current FROM amounts
    UNION ALL SELECT measure, week_start + 7, amount, false FROM amounts
),
shares AS (
    SELECT measure, week_start,
        count(*) FILTER (is_current) OVER weeks AS value_count,
        count(*) FILTER (NOT is_current) OVER weeks AS previous_count,
        count(*) FILTER (is_current) OVER (weeks ORDER BY amount) AS at_most,
        count(*) FILTER (NOT is_current) OVER (weeks ORDER BY amount) AS previous_at_most
    FROM compared
    WINDOW weeks AS (PARTITION BY measure, week_start)
)
SELECT measure, week_start, value_count, previous_count,
    max(abs(at_most / value_count - previous_at_most / previous_count)) AS distance
FROM shares
WHERE value_count > 0 AND previous_count > 0
GROUP BY ALL
