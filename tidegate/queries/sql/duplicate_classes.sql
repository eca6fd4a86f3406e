WITH landed AS (
    SELECT ingestion_id, batch_id, place, source_row_hash, source_record.pkid FROM ({{landed}})
),
contents AS (
    SELECT pkid, source_row_hash, place FROM landed
    UNION ALL SELECT standardized_record.pkid, source_row_hash, 0 FROM staged_records
)
SELECT ingestion_id, batch_id,
    CASE
        WHEN place > min(place) OVER (PARTITION BY batch_id, source_row_hash) THEN 'exact_duplicate'
        WHEN place > (SELECT min(place) FROM contents
            WHERE source_row_hash = landed.source_row_hash)
        THEN 'reingested'
        ELSE 'new'
    END AS duplicate_class,
    (SELECT count(DISTINCT source_row_hash) FROM contents WHERE pkid = landed.pkid) > 1
        AS is_collision
FROM landed
