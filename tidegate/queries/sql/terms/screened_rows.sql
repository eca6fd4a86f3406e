-- Validity and fingerprints of $1, which has an id and the contract's columns.
WITH row_cells AS (
    SELECT * FROM (SELECT id, COLUMNS(* EXCLUDE id)::VARCHAR FROM $1)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
)
SELECT * FROM ({{canonical_records row_cells}})
