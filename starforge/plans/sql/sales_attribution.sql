WITH t AS (SELECT order_id, sum(quantity * unit_price - discount_amount) AS net FROM sales_order_item GROUP BY 1),
o AS (SELECT order_id, customer_id, ((CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(order_date, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) - (CASE WHEN regexp_matches(order_date, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(order_date, -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(order_date, -5, 2) AS INTEGER) * 60 + CAST(substr(order_date, -2, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE) AS at FROM sales_order WHERE status IN ('PAID', 'FULFILLED')),
s AS (SELECT customer_id, ((CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(started_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) - (CASE WHEN regexp_matches(started_at, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(started_at, -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(started_at, -5, 2) AS INTEGER) * 60 + CAST(substr(started_at, -2, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE) AS at, lower(trim(source)) AS source FROM web_session),
m AS (SELECT o.order_id, s.source, s.at IS NOT NULL AS attributed
      FROM o LEFT JOIN s ON o.customer_id = s.customer_id AND s.at <= o.at AND s.at >= o.at - INTERVAL 720 HOUR
      QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY s.at DESC NULLS LAST, s.source NULLS LAST) = 1)
SELECT attributed, source, count(*) AS n_orders, CAST(coalesce(sum(t.net), 0) AS DECIMAL(38,2)) AS net_sales
FROM m LEFT JOIN t ON m.order_id = t.order_id GROUP BY 1, 2
