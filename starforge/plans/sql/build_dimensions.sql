WITH d AS (
  SELECT CAST((CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(order_date, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) AS DATE) AS d FROM sales_order
  UNION ALL SELECT CAST((CASE WHEN regexp_full_match(paid_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(paid_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) AS DATE) FROM payment
  UNION ALL SELECT CAST((CASE WHEN regexp_full_match(shipped_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(shipped_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) AS DATE) FROM shipment
  UNION ALL SELECT CAST((CASE WHEN regexp_full_match(delivered_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(delivered_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) AS DATE) FROM shipment
  UNION ALL SELECT CAST((CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(started_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) AS DATE) FROM web_session
  UNION ALL SELECT CAST((CASE WHEN regexp_full_match(responded_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(responded_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) AS DATE) FROM nps_response),
cust AS (SELECT customer_id, count(*) AS k FROM shopper GROUP BY 1),
fso AS (SELECT o.status, coalesce(c.k, 1) AS k FROM sales_order o LEFT JOIN cust c ON o.customer_id = c.customer_id),
n AS (
  SELECT 'dim_calendar' AS "table", coalesce(CAST(date_diff('day', min(d), max(d)) + 1 AS BIGINT), 0) AS n_rows FROM d
  UNION ALL SELECT 'dim_channel', count(*) FROM sales_channel
  UNION ALL SELECT 'dim_province', count(*) FROM province
  UNION ALL SELECT 'dim_address', count(*) FROM address
  UNION ALL SELECT 'dim_product', count(*) FROM product
  UNION ALL SELECT 'dim_customer', count(*) FROM shopper
  UNION ALL SELECT 'fact_sales_order', sum(k) FROM fso
  UNION ALL SELECT 'fact_sales_order_item', count(*) FROM sales_order_item
  UNION ALL SELECT 'fact_payment', count(*) FROM payment
  UNION ALL SELECT 'fact_shipment', count(*) FROM shipment
  UNION ALL SELECT 'fact_web_session', count(*) FROM web_session
  UNION ALL SELECT 'fact_nps_response', count(*) FROM nps_response)
SELECT "table", CAST(n_rows AS BIGINT) AS n_rows FROM n WHERE "table" LIKE 'dim_%'
