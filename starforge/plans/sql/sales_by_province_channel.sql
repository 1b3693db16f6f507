SELECT p.name AS province, c.code AS channel_code,
       CAST(sum(i.quantity * i.unit_price - i.discount_amount) AS DECIMAL(38,2)) AS net_sales,
       CAST(sum(i.quantity) AS BIGINT) AS units, count(DISTINCT o.order_id) AS n_orders
FROM sales_order_item i JOIN sales_order o ON i.order_id = o.order_id
LEFT JOIN address a ON o.shipping_address_id = a.address_id
LEFT JOIN province p ON a.province_id = p.province_id
LEFT JOIN sales_channel c ON o.channel_id = c.channel_id
WHERE o.status IN ('PAID', 'FULFILLED')
GROUP BY 1, 2
