SELECT count(DISTINCT customer_id) AS active_customers FROM sales_order o WHERE o.status IN ('PAID', 'FULFILLED')
