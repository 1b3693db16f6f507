WITH v AS (SELECT DISTINCT CAST(strftime((CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(started_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END), '%Y%m%d') AS INTEGER) AS date_sk, customer_id FROM web_session WHERE customer_id IS NOT NULL),
b AS (SELECT DISTINCT CAST(strftime((CASE WHEN regexp_full_match(o.order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(o.order_date, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END), '%Y%m%d') AS INTEGER) AS date_sk, customer_id FROM sales_order o WHERE o.status IN ('PAID', 'FULFILLED') AND customer_id IS NOT NULL)
SELECT v.date_sk, count(*) AS visitors, count(b.customer_id) AS buyers, CAST(count(b.customer_id) AS DOUBLE) / count(*) AS conversion
FROM v LEFT JOIN b ON v.date_sk = b.date_sk AND v.customer_id = b.customer_id
WHERE v.date_sk IS NOT NULL GROUP BY 1
