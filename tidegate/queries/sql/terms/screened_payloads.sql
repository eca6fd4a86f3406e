-- The outcome and fingerprint of the JSON texts in $1(id, payload).
WITH objects AS (SELECT id, {{readable payload}} AS body FROM $1),
members AS (
    SELECT objects.id, member.key AS column_name, member.value ->> '$' AS value, member.type
    FROM objects, json_each(body) AS member
),
shapes AS (
    SELECT id,
        count(*) = 84 AND count(data_type) = 84 AS has_fields,
        bool_and(type = 'NULL' OR if(
            data_type = 'int', type <> 'VARCHAR' AND regexp_full_match(value, '-?\d+'),
            type = 'VARCHAR'
        )) AS has_types
    FROM members LEFT JOIN contract_columns USING (column_name)
    GROUP BY id
)
SELECT id,
    CASE
        WHEN body IS NULL THEN 'unreadable'
        WHEN has_fields IS NOT TRUE THEN 'wrong_fields'
        WHEN NOT has_types OR failed_columns IS NOT NULL THEN 'invalid_value'
        ELSE 'loaded'
    END AS outcome,
    if(outcome = 'loaded', checked.fingerprint, NULL) AS fingerprint,
    if(outcome = 'loaded', checked.sync_time, NULL) AS sync_time,
    canonical_pkid
FROM objects
LEFT JOIN shapes USING (id)
LEFT JOIN ({{canonical_records members}}) AS checked USING (id)
