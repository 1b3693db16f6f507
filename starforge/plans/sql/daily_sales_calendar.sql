WITH d AS (
  SELECT CAST((CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(order_date, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) AS DATE) AS d FROM sales_order
  UNION ALL SELECT CAST((CASE WHEN regexp_full_match(paid_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(paid_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) AS DATE) FROM payment
  UNION ALL SELECT CAST((CASE WHEN regexp_full_match(shipped_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(shipped_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) AS DATE) FROM shipment
  UNION ALL SELECT CAST((CASE WHEN regexp_full_match(delivered_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(delivered_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) AS DATE) FROM shipment
  UNION ALL SELECT CAST((CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(started_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) AS DATE) FROM web_session
  UNION ALL SELECT CAST((CASE WHEN regexp_full_match(responded_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(responded_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) AS DATE) FROM nps_response
), b AS (SELECT min(d) AS lo, max(d) AS hi FROM d),
cal AS (SELECT CAST(strftime(CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE), '%Y%m%d') AS INTEGER) AS date_sk FROM b WHERE lo IS NOT NULL),
t AS (SELECT order_id, sum(quantity * unit_price - discount_amount) AS net FROM sales_order_item GROUP BY 1),
o AS (SELECT CAST(strftime((CASE WHEN regexp_full_match(o.order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(o.order_date, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END), '%Y%m%d') AS INTEGER) AS date_sk, count(*) AS n_orders, sum(t.net) AS net
      FROM sales_order o LEFT JOIN t ON o.order_id = t.order_id WHERE o.status IN ('PAID', 'FULFILLED') GROUP BY 1)
SELECT cal.date_sk, coalesce(o.n_orders, 0) AS n_orders, CAST(coalesce(o.net, 0) AS DECIMAL(38,2)) AS net_sales
FROM cal LEFT JOIN o ON cal.date_sk = o.date_sk
