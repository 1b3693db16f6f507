SELECT CAST(sum(i.quantity * i.unit_price - i.discount_amount) AS DECIMAL(38,2)) AS net_sales,
       CAST(sum(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS gross_sales,
       CAST(sum(i.quantity) AS BIGINT) AS units
FROM sales_order_item i JOIN sales_order o ON i.order_id = o.order_id
WHERE o.status IN ('PAID', 'FULFILLED')
