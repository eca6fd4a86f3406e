try_cast(regexp_extract((body -> '$1')::VARCHAR, '^\d+$') AS HUGEINT)
