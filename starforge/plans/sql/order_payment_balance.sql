WITH pay AS (SELECT DISTINCT payment_id, order_id, status, amount FROM payment),
po AS (SELECT order_id, count(DISTINCT payment_id) AS n_payments,
              sum(amount) FILTER (WHERE upper(trim(status)) IN ('APPROVED', 'APROBADO')) AS approved FROM pay GROUP BY 1)
SELECT o.order_id, o.total_amount, coalesce(po.n_payments, 0) AS n_payments,
       CAST(coalesce(po.approved, 0) AS DECIMAL(28,2)) AS approved_amount,
       CAST(o.total_amount - coalesce(po.approved, 0) AS DECIMAL(28,2)) AS balance
FROM sales_order o LEFT JOIN po ON o.order_id = po.order_id
