WITH pieces AS (
    SELECT batch_id, value
    FROM (SELECT batch_id, string_split(error_summary, '''') AS parts FROM ingest_runs),
        unnest(parts) WITH ORDINALITY AS part(value, place)
    WHERE place % 2 = 0 AND place < len(parts) AND value <> ''
)
SELECT batch_id, column_name, count(DISTINCT value) AS leaked_value_count
FROM pieces JOIN ({{order_cells}}) USING (value) JOIN contract_columns USING (column_name)
WHERE is_sensitive
GROUP BY ALL
