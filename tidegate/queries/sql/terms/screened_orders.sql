WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM market_orders)
SELECT * FROM numbered JOIN ({{screened_rows numbered}}) USING (id)
