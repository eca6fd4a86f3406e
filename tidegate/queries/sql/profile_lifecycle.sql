WITH orders AS (
    SELECT if({{well_formed create_time}}, create_time, NULL) AS created,
        if({{well_formed pay_time}}, pay_time, NULL) AS paid,
        if({{well_formed shipped_time}}, shipped_time, NULL) AS shipped,
        if({{well_formed completed_time}}, completed_time, NULL) AS completed,
        if({{well_formed update_time}}, update_time, NULL) AS updated
    FROM market_orders
)
SELECT count(*) FILTER (paid < created) AS pay_before_create_count,
    count(*) FILTER (shipped < paid) AS shipped_before_pay_count,
    count(*) FILTER (completed < shipped) AS completed_before_shipped_count,
    count(*) FILTER (updated < created) AS update_before_create_count
FROM orders
