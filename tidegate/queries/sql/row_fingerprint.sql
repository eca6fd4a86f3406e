SELECT fingerprint AS source_row_hash, canonical_json, count(*) AS row_count
FROM ({{screened_orders}})
WHERE fingerprint IS NOT NULL
GROUP BY ALL
