WITH ch AS (SELECT row_number() OVER (ORDER BY code NULLS LAST, channel_id NULLS LAST) AS channel_sk, channel_id FROM sales_channel),
pr AS (SELECT row_number() OVER (ORDER BY sku NULLS LAST, product_id NULLS LAST) AS product_sk, product_id FROM product)
SELECT i.order_item_id, i.order_id, CAST(strftime((CASE WHEN regexp_full_match(o.order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(o.order_date, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END), '%Y%m%d') AS INTEGER) AS date_sk, ch.channel_sk, pr.product_sk,
       i.quantity, i.unit_price, i.discount_amount,
       CAST(i.quantity * i.unit_price - i.discount_amount AS DECIMAL(18,2)) AS line_total
FROM sales_order_item i LEFT JOIN sales_order o ON i.order_id = o.order_id
LEFT JOIN ch ON o.channel_id = ch.channel_id
LEFT JOIN pr ON i.product_id = pr.product_id
