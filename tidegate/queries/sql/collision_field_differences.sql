WITH valid AS (
    SELECT pkid AS identifier, COLUMNS(*)::VARCHAR FROM ({{screened_orders}})
    WHERE fingerprint IS NOT NULL AND pkid IS NOT NULL
),
differing AS (
    SELECT identifier, column_name, count(*) OVER (PARTITION BY identifier) AS column_count
    FROM (
        FROM valid UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE identifier)))
    )
    JOIN contract_columns USING (column_name)
    GROUP BY identifier, column_name
    HAVING count(DISTINCT {{nfc value}}) + bool_or(value IS NULL)::INT > 1
)
SELECT column_name,
    count(identifier) AS differing_pkid_count,
    count(*) FILTER (column_count = 1) AS only_difference_count,
    (SELECT count(DISTINCT identifier) FROM differing) AS colliding_pkid_count
FROM contract_columns LEFT JOIN differing USING (column_name)
WHERE column_name <> 'pkid'
GROUP BY 1
