SELECT {{extremes quantity}},
    count(*) FILTER (quantity <= 0) AS nonpositive_quantity_count,
    {{extremes original_price}},
    count(*) FILTER (original_price < 0) AS negative_original_price_count,
    {{extremes buyer_total_amount}},
    count(*) FILTER (buyer_total_amount < 0) AS negative_buyer_total_count,
    {{extremes commission_fee}},
    count(*) FILTER (commission_fee < 0) AS negative_commission_fee_count,
    {{extremes escrow_amount}},
    count(*) FILTER (escrow_amount < 0) AS negative_escrow_amount_count
FROM market_orders
