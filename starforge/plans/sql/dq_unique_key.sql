SELECT 'shopper' AS "table", customer_id AS key_value, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows FROM shopper t GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'sales_order_item' AS "table", order_item_id AS key_value, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows FROM sales_order_item t GROUP BY order_item_id HAVING count(*) > 1
UNION ALL SELECT 'payment' AS "table", payment_id AS key_value, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows FROM payment t GROUP BY payment_id HAVING count(*) > 1
UNION ALL SELECT 'web_session' AS "table", session_id AS key_value, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows FROM web_session t GROUP BY session_id HAVING count(*) > 1
UNION ALL SELECT 'nps_response' AS "table", nps_id AS key_value, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows FROM nps_response t GROUP BY nps_id HAVING count(*) > 1
UNION ALL SELECT 'sales_order' AS "table", order_id AS key_value, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows FROM sales_order t GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'product' AS "table", product_id AS key_value, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows FROM product t GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'address' AS "table", address_id AS key_value, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows FROM address t GROUP BY address_id HAVING count(*) > 1
UNION ALL SELECT 'shipment' AS "table", shipment_id AS key_value, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows FROM shipment t GROUP BY shipment_id HAVING count(*) > 1
