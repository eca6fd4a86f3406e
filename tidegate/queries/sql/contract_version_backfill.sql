SELECT batch_id,
    coalesce(run.hash_contract_version, 1)::SMALLINT AS hash_contract_version,
    run.hash_contract_version IS NULL AS was_filled,
    coalesce(run.hash_contract_version, 1) > 0 AS is_valid,
    bool_and(coalesce(run.hash_contract_version, 1) > 0) OVER () AS can_commit
FROM ingest_runs AS run
