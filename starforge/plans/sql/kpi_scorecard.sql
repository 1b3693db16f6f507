WITH
sales AS (
  SELECT CAST(strftime((CASE WHEN regexp_full_match(o.order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(o.order_date, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END), '%Y%m') AS INTEGER) AS month_key,
         CAST(sum(i.quantity * i.unit_price - i.discount_amount) AS DECIMAL(38,2)) AS net_sales,
         count(DISTINCT o.order_id) AS n_orders
  FROM sales_order_item i JOIN sales_order o ON i.order_id = o.order_id WHERE o.status IN ('PAID', 'FULFILLED') GROUP BY 1),
act AS (SELECT CAST(strftime((CASE WHEN regexp_full_match(o.order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(o.order_date, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END), '%Y%m') AS INTEGER) AS month_key, count(DISTINCT customer_id) AS active_customers
        FROM sales_order o WHERE o.status IN ('PAID', 'FULFILLED') GROUP BY 1),
pay AS (SELECT CAST(strftime((CASE WHEN regexp_full_match(paid_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(paid_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END), '%Y%m') AS INTEGER) AS month_key, count(DISTINCT payment_id) AS approved_payments
        FROM payment WHERE upper(trim(status)) IN ('APPROVED', 'APROBADO') GROUP BY 1),
shp AS (SELECT CAST(strftime((CASE WHEN regexp_full_match(shipped_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(shipped_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END), '%Y%m') AS INTEGER) AS month_key, CAST(sum(cost) AS DECIMAL(38,2)) AS shipping_cost FROM shipment GROUP BY 1),
nps AS (SELECT CAST(strftime((CASE WHEN regexp_full_match(responded_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(responded_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END), '%Y%m') AS INTEGER) AS month_key,
               100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) / count(*) AS nps
        FROM nps_response WHERE score IS NOT NULL GROUP BY 1),
ses AS (SELECT CAST(strftime((CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(started_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END), '%Y%m') AS INTEGER) AS month_key, avg(CAST(duration_seconds AS DOUBLE)) AS avg_session_duration
        FROM web_session WHERE customer_id IS NOT NULL AND duration_seconds IS NOT NULL GROUP BY 1),
months AS (SELECT month_key FROM sales UNION SELECT month_key FROM act UNION SELECT month_key FROM pay
           UNION SELECT month_key FROM shp UNION SELECT month_key FROM nps UNION SELECT month_key FROM ses)
SELECT m.month_key, sales.net_sales, coalesce(act.active_customers, 0) AS active_customers,
       CAST(sales.net_sales AS DOUBLE) / nullif(sales.n_orders, 0) AS avg_ticket,
       coalesce(pay.approved_payments, 0) AS approved_payments, shp.shipping_cost, nps.nps, ses.avg_session_duration
FROM months m
LEFT JOIN sales ON m.month_key IS NOT DISTINCT FROM sales.month_key
LEFT JOIN act ON m.month_key IS NOT DISTINCT FROM act.month_key
LEFT JOIN pay ON m.month_key IS NOT DISTINCT FROM pay.month_key
LEFT JOIN shp ON m.month_key IS NOT DISTINCT FROM shp.month_key
LEFT JOIN nps ON m.month_key IS NOT DISTINCT FROM nps.month_key
LEFT JOIN ses ON m.month_key IS NOT DISTINCT FROM ses.month_key
