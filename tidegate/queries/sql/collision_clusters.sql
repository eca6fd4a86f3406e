WITH RECURSIVE records AS (
    SELECT source_row_hash, standardized_record.pkid, standardized_record.package_number
    FROM staged_records
    UNION SELECT source_row_hash, source_record.pkid, source_record.package_number
    FROM raw_observations
),
links AS (
    SELECT a.source_row_hash AS here, b.source_row_hash AS there
    FROM records AS a JOIN records AS b USING (pkid)
    UNION
    SELECT a.source_row_hash, b.source_row_hash
    FROM records AS a JOIN records AS b USING (package_number)
),
reachable(source_row_hash, here) AS (
    SELECT source_row_hash, source_row_hash FROM records
    UNION SELECT source_row_hash, there FROM reachable JOIN links USING (here)
)
SELECT source_row_hash, min(here) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY 1
