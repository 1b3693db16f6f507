SELECT 'sales_channel' AS "table", count(*) AS n_rows, 3 AS n_columns FROM sales_channel
UNION ALL SELECT 'province', count(*), 4 FROM province
UNION ALL SELECT 'product_category', count(*), 3 FROM product_category
UNION ALL SELECT 'product', count(*), 8 FROM product
UNION ALL SELECT 'shopper', count(*), 9 FROM shopper
UNION ALL SELECT 'address', count(*), 7 FROM address
UNION ALL SELECT 'sales_order', count(*), 12 FROM sales_order
UNION ALL SELECT 'sales_order_item', count(*), 6 FROM sales_order_item
UNION ALL SELECT 'payment', count(*), 6 FROM payment
UNION ALL SELECT 'shipment', count(*), 7 FROM shipment
UNION ALL SELECT 'web_session', count(*), 6 FROM web_session
UNION ALL SELECT 'nps_response', count(*), 6 FROM nps_response
