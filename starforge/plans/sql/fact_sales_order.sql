WITH p AS (SELECT row_number() OVER (ORDER BY name NULLS LAST, province_id NULLS LAST) AS province_sk, province_id FROM province),
a AS (SELECT a.address_id, p.province_sk FROM address a LEFT JOIN p ON a.province_id = p.province_id),
ch AS (SELECT row_number() OVER (ORDER BY code NULLS LAST, channel_id NULLS LAST) AS channel_sk, channel_id FROM sales_channel),
cu AS (SELECT row_number() OVER (ORDER BY customer_id NULLS LAST, email NULLS LAST, first_name NULLS LAST,
         last_name NULLS LAST, phone NULLS LAST, status NULLS LAST, created_at NULLS LAST) AS customer_sk, customer_id FROM shopper)
SELECT o.order_id, CAST(strftime((CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(order_date, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END), '%Y%m%d') AS INTEGER) AS date_sk, ch.channel_sk, cu.customer_sk, o.store_id AS store_id_src,
       a.province_sk, o.subtotal, o.tax_amount, o.shipping_fee, o.total_amount, o.status, o.currency_code
FROM sales_order o LEFT JOIN ch ON o.channel_id = ch.channel_id
LEFT JOIN cu ON o.customer_id = cu.customer_id
LEFT JOIN a ON o.shipping_address_id = a.address_id
