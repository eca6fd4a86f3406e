count(*) FILTER (NOT regexp_full_match($1, '[0-9a-f]{64}')) AS hash_format
