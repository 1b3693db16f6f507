SELECT p.payment_id, p.order_id, CAST(strftime((CASE WHEN regexp_full_match(p.paid_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(p.paid_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END), '%Y%m%d') AS INTEGER) AS date_sk, p.method, p.status, p.amount, o.customer_id
FROM payment p LEFT JOIN sales_order o ON p.order_id = o.order_id
