WITH records AS (SELECT ingestion_id AS id, source_record.* FROM raw_observations)
SELECT ingestion_id, batch_id,
    CASE
        WHEN fingerprint IS NULL THEN 'invalid_record'
        WHEN NOT regexp_full_match(source_row_hash, '[0-9a-f]{64}') THEN 'ill_formed_hash'
        ELSE 'hash_mismatch'
    END AS problem,
    fingerprint AS recomputed_hash
FROM raw_observations JOIN ({{screened_rows records}}) ON id = ingestion_id
WHERE fingerprint IS DISTINCT FROM source_row_hash
