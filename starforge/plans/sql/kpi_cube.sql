WITH t AS (SELECT order_id, sum(quantity * unit_price - discount_amount) AS net, count(*) AS n FROM sales_order_item GROUP BY 1),
o AS (SELECT o.*, c.code AS channel_code FROM sales_order o LEFT JOIN sales_channel c ON o.channel_id = c.channel_id),
s0 AS (SELECT CAST(year((CASE WHEN regexp_full_match(o.order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(o.order_date, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END)) * 10 + quarter((CASE WHEN regexp_full_match(o.order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(o.order_date, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END)) AS INTEGER) AS quarter_key, channel_code, customer_id, t.net, t.n FROM o LEFT JOIN t ON o.order_id = t.order_id WHERE o.status IN ('PAID', 'FULFILLED')),
sales AS (SELECT CASE grouping(quarter_key, channel_code) WHEN 0 THEN 'quarter_channel' WHEN 1 THEN 'quarter' WHEN 2 THEN 'channel' ELSE 'total' END AS level,
         quarter_key, channel_code, CAST(sum(net) AS DECIMAL(38,2)) AS net_sales, count(DISTINCT customer_id) AS active_customers, CAST(sum(net) AS DOUBLE) / nullif(count(n), 0) AS avg_ticket
          FROM s0 GROUP BY CUBE (quarter_key, channel_code)),
p0 AS (SELECT payment_id, any_value(order_id) AS order_id, any_value(paid_at) AS paid_at FROM payment WHERE upper(trim(status)) IN ('APPROVED', 'APROBADO') GROUP BY 1),
p1 AS (SELECT CAST(year((CASE WHEN regexp_full_match(paid_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(paid_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END)) * 10 + quarter((CASE WHEN regexp_full_match(paid_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(paid_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END)) AS INTEGER) AS quarter_key, channel_code FROM p0 LEFT JOIN o ON p0.order_id = o.order_id),
pay AS (SELECT CASE grouping(quarter_key, channel_code) WHEN 0 THEN 'quarter_channel' WHEN 1 THEN 'quarter' WHEN 2 THEN 'channel' ELSE 'total' END AS level,
         quarter_key, channel_code, count(*) AS approved_payments FROM p1 GROUP BY CUBE (quarter_key, channel_code)),
h0 AS (SELECT CAST(year((CASE WHEN regexp_full_match(shipped_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(shipped_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END)) * 10 + quarter((CASE WHEN regexp_full_match(shipped_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(shipped_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END)) AS INTEGER) AS quarter_key, channel_code, cost FROM shipment s LEFT JOIN o ON s.order_id = o.order_id),
shp AS (SELECT CASE grouping(quarter_key, channel_code) WHEN 0 THEN 'quarter_channel' WHEN 1 THEN 'quarter' WHEN 2 THEN 'channel' ELSE 'total' END AS level,
         quarter_key, channel_code, CAST(sum(cost) AS DECIMAL(38,2)) AS shipping_cost FROM h0 GROUP BY CUBE (quarter_key, channel_code)),
n0 AS (SELECT CAST(year((CASE WHEN regexp_full_match(responded_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(responded_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END)) * 10 + quarter((CASE WHEN regexp_full_match(responded_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(responded_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END)) AS INTEGER) AS quarter_key, c.code AS channel_code, score FROM nps_response n LEFT JOIN sales_channel c ON n.channel_id = c.channel_id WHERE score IS NOT NULL),
nps AS (SELECT CASE grouping(quarter_key, channel_code) WHEN 0 THEN 'quarter_channel' WHEN 1 THEN 'quarter' WHEN 2 THEN 'channel' ELSE 'total' END AS level,
         quarter_key, channel_code, 100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) / count(*) AS nps FROM n0 GROUP BY CUBE (quarter_key, channel_code)),
w0 AS (SELECT CAST(year((CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(started_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END)) * 10 + quarter((CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(started_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END)) AS INTEGER) AS quarter_key, (SELECT code FROM sales_channel WHERE upper(code) = 'ONLINE') AS channel_code, duration_seconds FROM web_session
       WHERE customer_id IS NOT NULL AND duration_seconds IS NOT NULL),
ses AS (SELECT CASE grouping(quarter_key, channel_code) WHEN 0 THEN 'quarter_channel' WHEN 1 THEN 'quarter' WHEN 2 THEN 'channel' ELSE 'total' END AS level,
         quarter_key, channel_code, avg(CAST(duration_seconds AS DOUBLE)) AS avg_session_duration FROM w0 GROUP BY CUBE (quarter_key, channel_code)),
k AS (SELECT level, quarter_key, channel_code FROM sales UNION SELECT level, quarter_key, channel_code FROM pay UNION SELECT level, quarter_key, channel_code FROM shp UNION SELECT level, quarter_key, channel_code FROM nps UNION SELECT level, quarter_key, channel_code FROM ses)
SELECT k.level, k.quarter_key, k.channel_code, net_sales, coalesce(active_customers, 0) AS active_customers, avg_ticket,
       coalesce(approved_payments, 0) AS approved_payments, shipping_cost, nps, avg_session_duration
FROM k
LEFT JOIN sales ON k.level = sales.level AND k.quarter_key IS NOT DISTINCT FROM sales.quarter_key AND k.channel_code IS NOT DISTINCT FROM sales.channel_code
LEFT JOIN pay ON k.level = pay.level AND k.quarter_key IS NOT DISTINCT FROM pay.quarter_key AND k.channel_code IS NOT DISTINCT FROM pay.channel_code
LEFT JOIN shp ON k.level = shp.level AND k.quarter_key IS NOT DISTINCT FROM shp.quarter_key AND k.channel_code IS NOT DISTINCT FROM shp.channel_code
LEFT JOIN nps ON k.level = nps.level AND k.quarter_key IS NOT DISTINCT FROM nps.quarter_key AND k.channel_code IS NOT DISTINCT FROM nps.channel_code
LEFT JOIN ses ON k.level = ses.level AND k.quarter_key IS NOT DISTINCT FROM ses.quarter_key AND k.channel_code IS NOT DISTINCT FROM ses.channel_code
