SELECT *, n_violations = 0 AS passed FROM (
SELECT 'nps_response' AS "table", 'score' AS "column", 'between 0 and 10' AS rule, count(score) AS n_checked,
       count(*) FILTER (WHERE score NOT BETWEEN 0 AND 10) AS n_violations FROM nps_response
UNION ALL SELECT 'sales_order_item', 'quantity', '> 0', count(quantity), count(*) FILTER (WHERE quantity <= 0) FROM sales_order_item
UNION ALL SELECT 'sales_order_item', 'unit_price', '>= 0', count(unit_price), count(*) FILTER (WHERE unit_price < 0) FROM sales_order_item
UNION ALL SELECT 'payment', 'amount', '>= 0', count(amount), count(*) FILTER (WHERE amount < 0) FROM payment
UNION ALL SELECT 'shipment', 'cost', '>= 0', count(cost), count(*) FILTER (WHERE cost < 0) FROM shipment
)
