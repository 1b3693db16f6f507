SELECT "table", "check", "column", CAST(observed AS BIGINT) AS observed, ("check" = 'null' OR observed = 0) AS passed FROM (
SELECT 'sales_order' AS "table", 'duplicate_key' AS "check", 'order_id' AS "column", coalesce(sum(n) FILTER (WHERE n > 1), 0) AS observed FROM (SELECT order_id, count(*) AS n FROM sales_order GROUP BY 1)
UNION ALL SELECT 'sales_order', 'null', 'channel_id', count(*) - count(channel_id) FROM sales_order
UNION ALL SELECT 'sales_order', 'null', 'customer_id', count(*) - count(customer_id) FROM sales_order
UNION ALL SELECT 'sales_order', 'null', 'store_id', count(*) - count(store_id) FROM sales_order
UNION ALL SELECT 'sales_order', 'null', 'shipping_address_id', count(*) - count(shipping_address_id) FROM sales_order
UNION ALL SELECT 'sales_order', 'bad_timestamp', 'order_date', count(order_date) - count((CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(order_date, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END)) FROM sales_order
UNION ALL SELECT 'sales_order_item' AS "table", 'duplicate_key' AS "check", 'order_item_id' AS "column", coalesce(sum(n) FILTER (WHERE n > 1), 0) AS observed FROM (SELECT order_item_id, count(*) AS n FROM sales_order_item GROUP BY 1)
UNION ALL SELECT 'sales_order_item', 'null', 'order_id', count(*) - count(order_id) FROM sales_order_item
UNION ALL SELECT 'sales_order_item', 'null', 'product_id', count(*) - count(product_id) FROM sales_order_item
UNION ALL SELECT 'payment' AS "table", 'duplicate_key' AS "check", 'payment_id' AS "column", coalesce(sum(n) FILTER (WHERE n > 1), 0) AS observed FROM (SELECT payment_id, count(*) AS n FROM payment GROUP BY 1)
UNION ALL SELECT 'payment', 'null', 'order_id', count(*) - count(order_id) FROM payment
UNION ALL SELECT 'payment', 'bad_timestamp', 'paid_at', count(paid_at) - count((CASE WHEN regexp_full_match(paid_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(paid_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END)) FROM payment
UNION ALL SELECT 'shipment' AS "table", 'duplicate_key' AS "check", 'shipment_id' AS "column", coalesce(sum(n) FILTER (WHERE n > 1), 0) AS observed FROM (SELECT shipment_id, count(*) AS n FROM shipment GROUP BY 1)
UNION ALL SELECT 'shipment', 'null', 'order_id', count(*) - count(order_id) FROM shipment
UNION ALL SELECT 'shipment', 'bad_timestamp', 'shipped_at', count(shipped_at) - count((CASE WHEN regexp_full_match(shipped_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(shipped_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END)) FROM shipment
UNION ALL SELECT 'shipment', 'bad_timestamp', 'delivered_at', count(delivered_at) - count((CASE WHEN regexp_full_match(delivered_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(delivered_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END)) FROM shipment
UNION ALL SELECT 'web_session' AS "table", 'duplicate_key' AS "check", 'session_id' AS "column", coalesce(sum(n) FILTER (WHERE n > 1), 0) AS observed FROM (SELECT session_id, count(*) AS n FROM web_session GROUP BY 1)
UNION ALL SELECT 'web_session', 'null', 'customer_id', count(*) - count(customer_id) FROM web_session
UNION ALL SELECT 'web_session', 'bad_timestamp', 'started_at', count(started_at) - count((CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(started_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END)) FROM web_session
UNION ALL SELECT 'nps_response' AS "table", 'duplicate_key' AS "check", 'nps_id' AS "column", coalesce(sum(n) FILTER (WHERE n > 1), 0) AS observed FROM (SELECT nps_id, count(*) AS n FROM nps_response GROUP BY 1)
UNION ALL SELECT 'nps_response', 'null', 'channel_id', count(*) - count(channel_id) FROM nps_response
UNION ALL SELECT 'nps_response', 'null', 'customer_id', count(*) - count(customer_id) FROM nps_response
UNION ALL SELECT 'nps_response', 'bad_timestamp', 'responded_at', count(responded_at) - count((CASE WHEN regexp_full_match(responded_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(responded_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END)) FROM nps_response
UNION ALL SELECT 'shopper' AS "table", 'duplicate_key' AS "check", 'customer_id' AS "column", coalesce(sum(n) FILTER (WHERE n > 1), 0) AS observed FROM (SELECT customer_id, count(*) AS n FROM shopper GROUP BY 1)
UNION ALL SELECT 'shopper', 'null', 'address_id', count(*) - count(address_id) FROM shopper
UNION ALL SELECT 'shopper', 'bad_timestamp', 'created_at', count(created_at) - count((CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(created_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END)) FROM shopper
UNION ALL SELECT 'nps_response', 'score_range', 'score', count(*) FILTER (WHERE score NOT BETWEEN 0 AND 10) FROM nps_response
)
