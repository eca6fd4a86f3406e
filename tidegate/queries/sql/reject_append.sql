SELECT source_row_number, fingerprint AS source_row_hash,
    'source_record_contract_validation' AS rule_code,
    'Source record failed canonical validation' AS reason,
    failed_columns
FROM ({{numbered_orders}})
WHERE fingerprint IS NULL
