SELECT subject, metric, value
FROM (SELECT COLUMNS(*)::VARCHAR FROM $1)
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE subject)))
