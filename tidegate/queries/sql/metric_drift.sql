WITH orders AS ({{timed_orders}}),
days AS (
    SELECT metric_date,
        count(sync_time)::DOUBLE AS row_count,
        (count(sync_time) - count(update_time)) / nullif(count(sync_time), 0)
            AS null_update_time_rate,
        max(original_price)::DOUBLE AS max_original_price,
        (epoch_us(metric_date + 1) - epoch_us(max(max(sync_time))
            OVER (ORDER BY metric_date))) / 60e6
            AS staleness_minutes
    FROM ({{sync_calendar}}) LEFT JOIN orders ON sync_day = metric_date
    GROUP BY 1
),
series AS (
    SELECT metric_date, metric, metric_value,
        quantile_disc(metric_value, 0.5) OVER (
            PARTITION BY metric ORDER BY metric_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        ) AS baseline
    FROM days UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(* EXCLUDE metric_date)))
)
SELECT *, coalesce(metric_value > 2 * baseline OR metric_value < baseline / 2, false) AS is_sudden
FROM series
