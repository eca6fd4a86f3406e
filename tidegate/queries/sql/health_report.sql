SELECT * FROM ({{daily_source_health}})
WHERE source_name = 'conn-000001' AND metric_date >= DATE '2026-01-25'
ORDER BY metric_date DESC
