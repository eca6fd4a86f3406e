WITH quarantined AS (SELECT rejection_id AS id, source_record AS payload FROM rejected_records)
SELECT id AS rejection_id,
    CASE
        WHEN outcome = 'unreadable' THEN 'unreadable'
        WHEN outcome <> 'loaded' THEN 'still_invalid'
        WHEN fingerprint IN (SELECT source_row_hash FROM staged_records) THEN 'already_staged'
        ELSE 'released'
    END AS outcome,
    fingerprint AS source_row_hash
FROM ({{screened_payloads quarantined}})
