WITH RECURSIVE walk(category_id, cur, up, depth, path) AS (
  SELECT category_id, category_id, parent_id, 0, name FROM product_category
  UNION ALL
  SELECT w.category_id, c.category_id, c.parent_id, w.depth + 1, c.name || ' > ' || w.path
  FROM walk w JOIN product_category c ON w.up = c.category_id
  WHERE w.depth < 11
),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY depth DESC) = 1)
SELECT l.category_id,
       CASE WHEN l.depth <= 10 THEN l.cur END AS root_id,
       CAST(least(l.depth, 10) AS INTEGER) AS depth,
       CASE WHEN l.depth <= 10 THEN l.path END AS path,
       CASE WHEN l.depth > 10 THEN true WHEN l.up IS NULL THEN false ELSE true END AS broken
FROM last l
