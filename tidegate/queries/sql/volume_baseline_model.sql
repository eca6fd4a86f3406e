WITH orders AS ({{timed_orders}}),
days AS (
    SELECT connection_id, metric_date, metric_date - DATE '2026-01-01' AS day_number,
        (SELECT count(*) FROM orders
            WHERE connection_id = known.connection_id AND sync_day = metric_date)
            AS row_count
    FROM (SELECT DISTINCT connection_id FROM orders) AS known, ({{sync_calendar}})
),
centred AS (
    SELECT *, avg(row_count) OVER weekday AS weekday_level,
        day_number - avg(day_number) OVER weekday AS shift
    FROM days
    WINDOW weekday AS (PARTITION BY connection_id, dayofweek(metric_date))
),
fitted AS (
    SELECT *,
        weekday_level + if(shift = 0, 0,
            shift * regr_slope(row_count, shift) OVER (PARTITION BY connection_id))
            AS expected
    FROM centred
)
SELECT connection_id, metric_date, row_count,
    if(abs(expected) <= 1e-6, 0, expected) AS expected_count,
    abs(row_count - expected)
        > greatest(1, 3 * sqrt(avg((row_count - expected) ** 2) OVER (PARTITION BY connection_id)))
        AS is_unusual
FROM fitted
