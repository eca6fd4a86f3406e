SELECT DISTINCT ON (batch_id) batch_id, schema_hash FROM schema_snapshots ORDER BY schema_hash DESC
