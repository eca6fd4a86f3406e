if($1 = 0, 'passed', 'failed') AS status,
($1)::DECIMAL(38, 10) AS observed_value,
0::DECIMAL(38, 10) AS threshold_value,
abs($1)::BIGINT AS affected_row_count
