WITH pay AS (SELECT DISTINCT payment_id, order_id, status, amount FROM payment),
po AS (SELECT order_id, sum(amount) FILTER (WHERE upper(trim(status)) IN ('APPROVED', 'APROBADO')) AS approved FROM pay GROUP BY 1),
b AS (SELECT o.order_id, o.total_amount, CAST(coalesce(po.approved, 0) AS DECIMAL(28,2)) AS approved_amount
      FROM sales_order o LEFT JOIN po ON o.order_id = po.order_id WHERE o.status IN ('PAID', 'FULFILLED') AND o.total_amount IS NOT NULL)
SELECT order_id, total_amount, approved_amount, CAST(total_amount - approved_amount AS DECIMAL(28,2)) AS balance
FROM b WHERE approved_amount < total_amount
