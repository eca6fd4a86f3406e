WITH contract AS (
    SELECT list(column_name ORDER BY ordinal_position) AS expected FROM contract_columns
),
captures AS (
    SELECT source_name, captured_at, list(column_name ORDER BY ordinal_position) AS observed
    FROM source_columns GROUP BY ALL
),
compared AS (
    SELECT *,
        list_filter(
            generate_series(1, greatest(len(expected), len(observed))),
            lambda place: expected[place] IS DISTINCT FROM observed[place]
        )[1]::INT AS first_mismatch
    FROM captures, contract
)
SELECT source_name, captured_at::TIMESTAMP AS captured_at, len(observed)::INT AS column_count,
    CASE
        WHEN len(observed) <> len(expected) THEN 'count_differs'
        WHEN first_mismatch IS NOT NULL THEN 'name_differs'
        ELSE 'ok'
    END AS verdict,
    first_mismatch, expected[first_mismatch] AS expected_name,
    observed[first_mismatch] AS observed_name
FROM compared
