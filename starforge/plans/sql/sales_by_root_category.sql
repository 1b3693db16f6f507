WITH RECURSIVE walk(category_id, cur, up, depth) AS (
  SELECT category_id, category_id, parent_id, 0 FROM product_category
  UNION ALL
  SELECT w.category_id, c.category_id, c.parent_id, w.depth + 1
  FROM walk w JOIN product_category c ON w.up = c.category_id WHERE w.depth < 11
),
root AS (SELECT category_id, CASE WHEN depth <= 10 THEN cur END AS root_id
         FROM walk QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY depth DESC) = 1),
l AS (SELECT r.root_id, i.quantity, i.quantity * i.unit_price - i.discount_amount AS net
      FROM sales_order_item i JOIN sales_order o ON i.order_id = o.order_id
      LEFT JOIN product p ON i.product_id = p.product_id
      LEFT JOIN root r ON p.category_id = r.category_id
      WHERE o.status IN ('PAID', 'FULFILLED'))
SELECT l.root_id, c.name AS root_name, CAST(sum(net) AS DECIMAL(38,2)) AS net_sales, CAST(sum(quantity) AS BIGINT) AS units
FROM l LEFT JOIN product_category c ON l.root_id = c.category_id GROUP BY 1, 2
