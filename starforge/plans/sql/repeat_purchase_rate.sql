WITH c AS (SELECT customer_id, count(DISTINCT order_id) AS n FROM sales_order o WHERE o.status IN ('PAID', 'FULFILLED') AND customer_id IS NOT NULL GROUP BY 1)
SELECT count(*) AS active_customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / nullif(count(*), 0) AS repeat_rate FROM c
