WITH staged AS (SELECT source_row_hash AS id, standardized_record.* FROM staged_records)
SELECT id AS source_row_hash, fingerprint_v2 AS hash_v2,
    nullif(count(fingerprint_v2) OVER (PARTITION BY fingerprint_v2), 0) AS same_content_count
FROM ({{screened_rows staged}})
