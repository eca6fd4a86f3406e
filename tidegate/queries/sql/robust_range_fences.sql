WITH RECURSIVE remaining AS (
    SELECT measure, value::DECIMAL(18, 2) AS value, 0 AS pass
    FROM (
        SELECT quantity, original_price, buyer_total_amount, commission_fee, escrow_amount
        FROM market_orders
    )
    UNPIVOT (value FOR measure IN (COLUMNS(*)))
    UNION ALL
    SELECT measure, value, pass + 1
    FROM (
        SELECT *, abs(value - avg(value) OVER same) <= 3 * stddev_pop(value) OVER same AS is_kept
        FROM remaining
        WINDOW same AS (PARTITION BY measure)
    )
    QUALIFY is_kept AND NOT bool_and(is_kept) OVER (PARTITION BY measure)
)
SELECT DISTINCT ON (measure) measure, pass AS round_count, count(*) AS kept_count,
    max(count(*)) OVER (PARTITION BY measure) - count(*) AS outlier_count,
    min(value) AS lowest_kept, max(value) AS highest_kept,
    avg(value) AS kept_mean, stddev_pop(value) AS kept_stddev
FROM remaining
GROUP BY measure, pass
ORDER BY pass DESC
