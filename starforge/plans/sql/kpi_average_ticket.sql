WITH s AS (
  SELECT CAST(sum(i.quantity * i.unit_price - i.discount_amount) AS DECIMAL(38,2)) AS net_sales,
         count(DISTINCT o.order_id) AS n_orders
  FROM sales_order_item i JOIN sales_order o ON i.order_id = o.order_id WHERE o.status IN ('PAID', 'FULFILLED'))
SELECT net_sales, n_orders, CAST(net_sales AS DOUBLE) / nullif(n_orders, 0) AS avg_ticket FROM s
