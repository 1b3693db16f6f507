WITH a AS (SELECT DISTINCT customer_id, CAST(strftime((CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(order_date, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END), '%Y%m') AS INTEGER) AS m FROM sales_order
           WHERE status IN ('PAID', 'FULFILLED') AND customer_id IS NOT NULL),
a2 AS (SELECT * FROM a WHERE m IS NOT NULL),
f AS (SELECT customer_id, min(m) AS cohort FROM a2 GROUP BY 1),
c AS (SELECT f.cohort, CAST((a2.m // 100) * 12 + a2.m % 100 - ((f.cohort // 100) * 12 + f.cohort % 100) AS INTEGER) AS months_since,
             count(*) AS active_customers
      FROM a2 JOIN f USING (customer_id) GROUP BY 1, 2),
s AS (SELECT cohort, active_customers AS cohort_size FROM c WHERE months_since = 0)
SELECT c.cohort AS cohort_month, c.months_since, c.active_customers, s.cohort_size,
       CAST(c.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM c JOIN s USING (cohort)
