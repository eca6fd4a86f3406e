coalesce(
    regexp_full_match($1, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{7}')
    AND $1 >= '0001'
    AND try_cast(left($1, 10) AS DATE) IS NOT NULL,
    false
)
