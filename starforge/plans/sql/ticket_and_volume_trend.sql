WITH m AS (
  SELECT CAST(strftime((CASE WHEN regexp_full_match(o.order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(o.order_date, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END), '%Y%m') AS INTEGER) AS month_key, count(DISTINCT o.order_id) AS n_orders, CAST(sum(i.quantity) AS BIGINT) AS units,
         CAST(coalesce(sum(i.quantity * i.unit_price - i.discount_amount), 0) AS DECIMAL(38,2)) AS net_sales
  FROM sales_order_item i JOIN sales_order o ON i.order_id = o.order_id
  WHERE o.status IN ('PAID', 'FULFILLED') GROUP BY 1),
b AS (SELECT min(month_key) AS lo, max(month_key) AS hi FROM m WHERE month_key IS NOT NULL),
s AS (SELECT CAST(strftime(unnest(generate_series(make_date(lo // 100, lo % 100, 1), make_date(hi // 100, hi % 100, 1), INTERVAL 1 MONTH)), '%Y%m') AS INTEGER) AS month_key FROM b),
f AS (SELECT s.month_key, coalesce(m.n_orders, 0) AS n_orders, coalesce(m.units, 0) AS units,
             CAST(coalesce(m.net_sales, 0) AS DECIMAL(38,2)) AS net_sales FROM s LEFT JOIN (SELECT * FROM m WHERE month_key IS NOT NULL) m USING (month_key))
SELECT month_key, n_orders, units, net_sales, CAST(net_sales AS DOUBLE) / nullif(n_orders, 0) AS avg_ticket,
       CAST(net_sales - lag(net_sales) OVER (ORDER BY month_key) AS DECIMAL(38,2)) AS net_sales_change
FROM f
