WITH entries AS (
    SELECT *,
        '{"character_maximum_length":' || coalesce(character_maximum_length::TEXT, 'null')
        || ',"column_name":' || {{json_string column_name}}
        || ',"data_type":' || {{json_string data_type}}
        || ',"datetime_precision":' || coalesce(datetime_precision::TEXT, 'null')
        || ',"is_nullable":' || (is_nullable = 'YES')
        || ',"numeric_precision":' || coalesce(numeric_precision::TEXT, 'null')
        || ',"numeric_scale":' || coalesce(numeric_scale::TEXT, 'null')
        || ',"ordinal_position":' || ordinal_position || '}' AS entry
    FROM source_columns
)
SELECT source_name, captured_at::TIMESTAMP AS captured_at, count(*)::INT AS column_count,
    bool_and(coalesce(is_nullable IN ('YES', 'NO'), false)) AS is_valid,
    if(is_valid, sha256('[' || string_agg(entry, ',' ORDER BY ordinal_position) || ']'), NULL)
        AS schema_hash
FROM entries
GROUP BY 1, 2
