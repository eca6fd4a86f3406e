WITH landed AS (SELECT batch_id, place, source_row_hash, source_record.pkid FROM ({{landed}})),
contents AS (
    SELECT pkid, source_row_hash, place FROM landed
    UNION ALL SELECT standardized_record.pkid, source_row_hash, 0 FROM staged_records
),
colliding AS (
    SELECT batch_id, pkid
    FROM (SELECT batch_id, pkid, max(place) AS merged_up_to FROM landed GROUP BY ALL)
    JOIN contents USING (pkid)
    WHERE place <= merged_up_to
    GROUP BY ALL
    HAVING count(DISTINCT source_row_hash) > 1
)
SELECT batch_id, 'masked_pkid_collision_count' AS rule_code, 'warning' AS severity,
    {{zero_verdict count(pkid)}}
FROM ({{backlog_runs}}) AS run LEFT JOIN colliding USING (batch_id)
WHERE run.status = 'succeeded'
GROUP BY batch_id
