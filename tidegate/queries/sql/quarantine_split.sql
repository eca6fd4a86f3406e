SELECT connection_id, failed_columns IS NULL AS is_valid, failed_columns AS defect,
    count(*) AS row_count
FROM ({{screened_orders}})
GROUP BY ALL
