min($1) AS min_$1, max($1) AS max_$1
