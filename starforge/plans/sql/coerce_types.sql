SELECT order_id, ((CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(order_date, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) - (CASE WHEN regexp_matches(order_date, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(order_date, -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(order_date, -5, 2) AS INTEGER) * 60 + CAST(substr(order_date, -2, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE) AS order_ts, channel_id, customer_id, store_id, shipping_address_id, subtotal, tax_amount,
       coalesce(shipping_fee, 0.00) AS shipping_fee, total_amount,
       CASE WHEN trim(status) <> '' THEN status END AS status,
       CASE WHEN trim(currency_code) <> '' THEN currency_code END AS currency_code
FROM sales_order
