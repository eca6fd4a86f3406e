(
    (sign($1) * ((abs($1)::HUGEINT * 1000 + 3) // 6))::DECIMAL(27, 0) * 0.0000000001
)::DECIMAL(38, 10)
