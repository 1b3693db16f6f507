SELECT 'sales_order.channel_id' AS child, count(c.channel_id) AS n_checked, count(*) FILTER (WHERE c.channel_id IS NOT NULL AND c.channel_id NOT IN (SELECT channel_id FROM sales_channel WHERE channel_id IS NOT NULL)) AS n_orphans FROM sales_order c
UNION ALL SELECT 'nps_response.channel_id' AS child, count(c.channel_id) AS n_checked, count(*) FILTER (WHERE c.channel_id IS NOT NULL AND c.channel_id NOT IN (SELECT channel_id FROM sales_channel WHERE channel_id IS NOT NULL)) AS n_orphans FROM nps_response c
UNION ALL SELECT 'sales_order.customer_id' AS child, count(c.customer_id) AS n_checked, count(*) FILTER (WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM shopper WHERE customer_id IS NOT NULL)) AS n_orphans FROM sales_order c
UNION ALL SELECT 'web_session.customer_id' AS child, count(c.customer_id) AS n_checked, count(*) FILTER (WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM shopper WHERE customer_id IS NOT NULL)) AS n_orphans FROM web_session c
UNION ALL SELECT 'nps_response.customer_id' AS child, count(c.customer_id) AS n_checked, count(*) FILTER (WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM shopper WHERE customer_id IS NOT NULL)) AS n_orphans FROM nps_response c
UNION ALL SELECT 'sales_order.shipping_address_id' AS child, count(c.shipping_address_id) AS n_checked, count(*) FILTER (WHERE c.shipping_address_id IS NOT NULL AND c.shipping_address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL)) AS n_orphans FROM sales_order c
UNION ALL SELECT 'shopper.address_id' AS child, count(c.address_id) AS n_checked, count(*) FILTER (WHERE c.address_id IS NOT NULL AND c.address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL)) AS n_orphans FROM shopper c
UNION ALL SELECT 'address.province_id' AS child, count(c.province_id) AS n_checked, count(*) FILTER (WHERE c.province_id IS NOT NULL AND c.province_id NOT IN (SELECT province_id FROM province WHERE province_id IS NOT NULL)) AS n_orphans FROM address c
UNION ALL SELECT 'product.category_id' AS child, count(c.category_id) AS n_checked, count(*) FILTER (WHERE c.category_id IS NOT NULL AND c.category_id NOT IN (SELECT category_id FROM product_category WHERE category_id IS NOT NULL)) AS n_orphans FROM product c
UNION ALL SELECT 'product_category.parent_id' AS child, count(c.parent_id) AS n_checked, count(*) FILTER (WHERE c.parent_id IS NOT NULL AND c.parent_id NOT IN (SELECT category_id FROM product_category WHERE category_id IS NOT NULL)) AS n_orphans FROM product_category c
UNION ALL SELECT 'sales_order_item.product_id' AS child, count(c.product_id) AS n_checked, count(*) FILTER (WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL)) AS n_orphans FROM sales_order_item c
UNION ALL SELECT 'sales_order_item.order_id' AS child, count(c.order_id) AS n_checked, count(*) FILTER (WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM sales_order WHERE order_id IS NOT NULL)) AS n_orphans FROM sales_order_item c
UNION ALL SELECT 'payment.order_id' AS child, count(c.order_id) AS n_checked, count(*) FILTER (WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM sales_order WHERE order_id IS NOT NULL)) AS n_orphans FROM payment c
UNION ALL SELECT 'shipment.order_id' AS child, count(c.order_id) AS n_checked, count(*) FILTER (WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM sales_order WHERE order_id IS NOT NULL)) AS n_orphans FROM shipment c
