WITH delivered AS (SELECT delivery_id AS id, * FROM order_feed)
SELECT delivery_id, source_name, received_at::TIMESTAMP AS received_at, screened.*
FROM delivered JOIN ({{screened_payloads delivered}}) AS screened USING (id)
