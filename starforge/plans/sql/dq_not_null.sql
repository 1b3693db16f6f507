SELECT 'sales_order' AS "table", 'order_id' AS "column", count(*) AS n_rows, count(*) - count(order_id) AS n_null FROM sales_order
UNION ALL SELECT 'sales_order' AS "table", 'channel_id' AS "column", count(*) AS n_rows, count(*) - count(channel_id) AS n_null FROM sales_order
UNION ALL SELECT 'sales_order' AS "table", 'customer_id' AS "column", count(*) AS n_rows, count(*) - count(customer_id) AS n_null FROM sales_order
UNION ALL SELECT 'sales_order' AS "table", 'store_id' AS "column", count(*) AS n_rows, count(*) - count(store_id) AS n_null FROM sales_order
UNION ALL SELECT 'sales_order' AS "table", 'shipping_address_id' AS "column", count(*) AS n_rows, count(*) - count(shipping_address_id) AS n_null FROM sales_order
UNION ALL SELECT 'sales_order' AS "table", 'total_amount' AS "column", count(*) AS n_rows, count(*) - count(total_amount) AS n_null FROM sales_order
UNION ALL SELECT 'sales_order' AS "table", 'status' AS "column", count(*) AS n_rows, count(*) - count(status) AS n_null FROM sales_order
UNION ALL SELECT 'sales_order_item' AS "table", 'order_item_id' AS "column", count(*) AS n_rows, count(*) - count(order_item_id) AS n_null FROM sales_order_item
UNION ALL SELECT 'sales_order_item' AS "table", 'order_id' AS "column", count(*) AS n_rows, count(*) - count(order_id) AS n_null FROM sales_order_item
UNION ALL SELECT 'sales_order_item' AS "table", 'product_id' AS "column", count(*) AS n_rows, count(*) - count(product_id) AS n_null FROM sales_order_item
UNION ALL SELECT 'sales_order_item' AS "table", 'quantity' AS "column", count(*) AS n_rows, count(*) - count(quantity) AS n_null FROM sales_order_item
UNION ALL SELECT 'sales_order_item' AS "table", 'unit_price' AS "column", count(*) AS n_rows, count(*) - count(unit_price) AS n_null FROM sales_order_item
UNION ALL SELECT 'payment' AS "table", 'payment_id' AS "column", count(*) AS n_rows, count(*) - count(payment_id) AS n_null FROM payment
UNION ALL SELECT 'payment' AS "table", 'order_id' AS "column", count(*) AS n_rows, count(*) - count(order_id) AS n_null FROM payment
UNION ALL SELECT 'payment' AS "table", 'status' AS "column", count(*) AS n_rows, count(*) - count(status) AS n_null FROM payment
UNION ALL SELECT 'payment' AS "table", 'amount' AS "column", count(*) AS n_rows, count(*) - count(amount) AS n_null FROM payment
UNION ALL SELECT 'shipment' AS "table", 'shipment_id' AS "column", count(*) AS n_rows, count(*) - count(shipment_id) AS n_null FROM shipment
UNION ALL SELECT 'shipment' AS "table", 'order_id' AS "column", count(*) AS n_rows, count(*) - count(order_id) AS n_null FROM shipment
UNION ALL SELECT 'shipment' AS "table", 'status' AS "column", count(*) AS n_rows, count(*) - count(status) AS n_null FROM shipment
UNION ALL SELECT 'web_session' AS "table", 'session_id' AS "column", count(*) AS n_rows, count(*) - count(session_id) AS n_null FROM web_session
UNION ALL SELECT 'web_session' AS "table", 'customer_id' AS "column", count(*) AS n_rows, count(*) - count(customer_id) AS n_null FROM web_session
UNION ALL SELECT 'nps_response' AS "table", 'nps_id' AS "column", count(*) AS n_rows, count(*) - count(nps_id) AS n_null FROM nps_response
UNION ALL SELECT 'nps_response' AS "table", 'channel_id' AS "column", count(*) AS n_rows, count(*) - count(channel_id) AS n_null FROM nps_response
UNION ALL SELECT 'nps_response' AS "table", 'customer_id' AS "column", count(*) AS n_rows, count(*) - count(customer_id) AS n_null FROM nps_response
UNION ALL SELECT 'nps_response' AS "table", 'score' AS "column", count(*) AS n_rows, count(*) - count(score) AS n_null FROM nps_response
UNION ALL SELECT 'shopper' AS "table", 'customer_id' AS "column", count(*) AS n_rows, count(*) - count(customer_id) AS n_null FROM shopper
UNION ALL SELECT 'shopper' AS "table", 'status' AS "column", count(*) AS n_rows, count(*) - count(status) AS n_null FROM shopper
UNION ALL SELECT 'shopper' AS "table", 'address_id' AS "column", count(*) AS n_rows, count(*) - count(address_id) AS n_null FROM shopper
UNION ALL SELECT 'product' AS "table", 'product_id' AS "column", count(*) AS n_rows, count(*) - count(product_id) AS n_null FROM product
UNION ALL SELECT 'product' AS "table", 'category_id' AS "column", count(*) AS n_rows, count(*) - count(category_id) AS n_null FROM product
UNION ALL SELECT 'product' AS "table", 'status' AS "column", count(*) AS n_rows, count(*) - count(status) AS n_null FROM product
UNION ALL SELECT 'address' AS "table", 'address_id' AS "column", count(*) AS n_rows, count(*) - count(address_id) AS n_null FROM address
UNION ALL SELECT 'address' AS "table", 'province_id' AS "column", count(*) AS n_rows, count(*) - count(province_id) AS n_null FROM address
