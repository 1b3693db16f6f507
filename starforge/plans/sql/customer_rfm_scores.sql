WITH t AS (SELECT order_id, sum(quantity * unit_price - discount_amount) AS net FROM sales_order_item GROUP BY 1),
s AS (SELECT o.customer_id, count(*) AS n_orders, CAST(sum(t.net) AS DECIMAL(38,2)) AS net_sales,
       min(CAST((CASE WHEN regexp_full_match(o.order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(o.order_date, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) AS DATE)) AS first_order_date, max(CAST((CASE WHEN regexp_full_match(o.order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(o.order_date, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) AS DATE)) AS last_order_date
FROM sales_order o LEFT JOIN t ON o.order_id = t.order_id
WHERE o.status IN ('PAID', 'FULFILLED') AND o.customer_id IS NOT NULL GROUP BY 1),
w AS (SELECT *, count(*) OVER () AS n, max(last_order_date) OVER () AS latest,
             rank() OVER (ORDER BY last_order_date NULLS FIRST) - 1 AS r, rank() OVER (ORDER BY n_orders) - 1 AS f,
             rank() OVER (ORDER BY net_sales NULLS FIRST) - 1 AS m FROM s)
SELECT customer_id, date_diff('day', last_order_date, latest) AS recency_days, n_orders, net_sales,
       CAST(1 + (5 * r) // n AS INTEGER) AS recency_score, CAST(1 + (5 * f) // n AS INTEGER) AS frequency_score,
       CAST(1 + (5 * m) // n AS INTEGER) AS monetary_score
FROM w
