(CASE WHEN {{well_formed $1}} THEN try_cast(left($1, 26) AS TIMESTAMP) END)
