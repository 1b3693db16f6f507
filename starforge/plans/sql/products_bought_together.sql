WITH b AS (SELECT DISTINCT i.order_id, i.product_id FROM sales_order_item i JOIN sales_order o ON i.order_id = o.order_id
           WHERE o.status IN ('PAID', 'FULFILLED') AND i.product_id IS NOT NULL),
p AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
t AS (SELECT count(DISTINCT order_id) AS n FROM b),
x AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
      FROM b a JOIN b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT product_a, product_b, n_orders, n_orders / pa.n AS share_of_a, n_orders / pb.n AS share_of_b,
       CAST(n_orders AS DOUBLE) * t.n / (CAST(pa.n AS DOUBLE) * pb.n) AS lift
FROM x JOIN p pa ON product_a = pa.product_id JOIN p pb ON product_b = pb.product_id, t
