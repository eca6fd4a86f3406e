WITH new_contents AS (
    SELECT DISTINCT ON (canonical_pkid, fingerprint) * FROM ({{screened_deliveries}})
    WHERE outcome = 'loaded' AND canonical_pkid IS NOT NULL
    ORDER BY received_at, delivery_id
)
SELECT delivery_id, source_name, received_at,
    count(*) OVER (PARTITION BY canonical_pkid ORDER BY received_at, delivery_id) AS content_count
FROM new_contents
QUALIFY content_count > 1
