WITH s AS (
  SELECT CAST(strftime((CASE WHEN regexp_full_match(o.order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(o.order_date, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END), '%Y%m') AS INTEGER) AS month_key, i.product_id,
         CAST(sum(i.quantity * i.unit_price - i.discount_amount) AS DECIMAL(38,2)) AS net_sales
  FROM sales_order_item i JOIN sales_order o ON i.order_id = o.order_id
  WHERE o.status IN ('PAID', 'FULFILLED') AND i.quantity IS NOT NULL AND i.unit_price IS NOT NULL AND i.discount_amount IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month_key ORDER BY net_sales DESC) AS INTEGER) AS rank FROM s)
SELECT r.month_key, r.product_id, p.sku, r.net_sales, r.rank
FROM r LEFT JOIN product p ON r.product_id = p.product_id WHERE r.rank <= 10 AND r.month_key IS NOT NULL
