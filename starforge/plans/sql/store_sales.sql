WITH orders AS (
  SELECT o.order_id, o.store_id
  FROM sales_order o
  WHERE o.status IN ('PAID', 'FULFILLED')
    AND o.channel_id IN (SELECT channel_id FROM sales_channel WHERE upper(code) = 'OFFLINE')
), lines AS (
  SELECT order_id, sum(quantity * unit_price - discount_amount) AS net
  FROM sales_order_item
  GROUP BY order_id
), sales AS (
  SELECT store_id, count(*) AS n_orders, sum(net) AS net
  FROM orders LEFT JOIN lines USING (order_id)
  GROUP BY store_id
)
SELECT coalesce(s.store_id, x.store_id) AS store_id, s.name, p.name AS province,
       coalesce(x.n_orders, 0) AS n_orders, CAST(coalesce(x.net, 0) AS DECIMAL(38, 2)) AS net_sales
FROM store s
FULL JOIN sales x ON s.store_id = x.store_id
LEFT JOIN address a ON a.address_id = s.address_id
LEFT JOIN province p ON p.province_id = a.province_id
