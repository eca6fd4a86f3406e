WITH pairs AS (
    SELECT snapshot_id,
        lag(snapshot_id) OVER (PARTITION BY source_schema, source_table ORDER BY captured_at,
            snapshot_id)
            AS previous_snapshot_id
    FROM schema_snapshots
    QUALIFY previous_snapshot_id IS NOT NULL
),
entries AS (
    SELECT DISTINCT ON (owner, entry.column_name) owner, entry.column_name, entry.ordinal_position,
        json_array(
            entry.data_type, entry.character_maximum_length, entry.numeric_precision,
            entry.numeric_scale, entry.datetime_precision, entry.is_nullable
        )::TEXT AS description
    FROM schema_snapshots AS snapshots(owner),
        unnest(schema_definition) WITH ORDINALITY AS listed(entry, place)
    WHERE entry.column_name IS NOT NULL
    ORDER BY place
)
SELECT snapshot_id, column_name, previous_snapshot_id,
    CASE
        WHEN earlier.owner IS NULL THEN 'added'
        WHEN later.owner IS NULL THEN 'removed'
        WHEN earlier.description <> later.description THEN 'altered'
        WHEN earlier.ordinal_position IS DISTINCT FROM later.ordinal_position THEN 'moved'
    END AS change,
    earlier.ordinal_position AS old_position,
    later.ordinal_position AS new_position
FROM (FROM pairs JOIN entries ON owner = previous_snapshot_id) AS earlier
FULL JOIN (FROM pairs JOIN entries ON owner = snapshot_id) AS later
    USING (snapshot_id, previous_snapshot_id, column_name)
WHERE change IS NOT NULL
