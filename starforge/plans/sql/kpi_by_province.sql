WITH
home AS (SELECT s.customer_id, p.name AS province FROM (SELECT customer_id, min(address_id) AS address_id FROM shopper GROUP BY 1) s
         JOIN address a ON s.address_id = a.address_id JOIN province p ON a.province_id = p.province_id),
l AS (SELECT order_id, sum(quantity * unit_price - discount_amount) AS net, count(*) AS n FROM sales_order_item GROUP BY 1),
sales AS (SELECT province, CAST(sum(net) AS DECIMAL(38,2)) AS net_sales, count(DISTINCT o.customer_id) AS active_customers,
                 CAST(sum(net) AS DOUBLE) / nullif(count(l.n), 0) AS avg_ticket
          FROM sales_order o LEFT JOIN home ON o.customer_id = home.customer_id LEFT JOIN l ON o.order_id = l.order_id
          WHERE o.status IN ('PAID', 'FULFILLED') AND CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
       THEN CAST(try_cast(replace(left(order_date, 19), 'T', ' ') AS TIMESTAMP) AS DATE) END BETWEEN DATE '2024-11-15' AND DATE '2025-02-14' GROUP BY 1),
pay AS (SELECT province, count(*) AS approved_payments
        FROM (SELECT DISTINCT payment_id, order_id FROM payment WHERE upper(trim(status)) IN ('APPROVED', 'APROBADO') AND CASE WHEN regexp_full_match(paid_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
       THEN CAST(try_cast(replace(left(paid_at, 19), 'T', ' ') AS TIMESTAMP) AS DATE) END BETWEEN DATE '2024-11-15' AND DATE '2025-02-14') p
        LEFT JOIN sales_order o ON p.order_id = o.order_id LEFT JOIN home ON o.customer_id = home.customer_id GROUP BY 1),
shp AS (SELECT province, CAST(sum(cost) AS DECIMAL(38,2)) AS shipping_cost
        FROM shipment s LEFT JOIN sales_order o ON s.order_id = o.order_id LEFT JOIN home ON o.customer_id = home.customer_id
        WHERE CASE WHEN regexp_full_match(shipped_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
       THEN CAST(try_cast(replace(left(shipped_at, 19), 'T', ' ') AS TIMESTAMP) AS DATE) END BETWEEN DATE '2024-11-15' AND DATE '2025-02-14' GROUP BY 1),
nps AS (SELECT province, 100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) / count(*) AS nps
        FROM nps_response r LEFT JOIN home ON r.customer_id = home.customer_id WHERE score IS NOT NULL AND CASE WHEN regexp_full_match(responded_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
       THEN CAST(try_cast(replace(left(responded_at, 19), 'T', ' ') AS TIMESTAMP) AS DATE) END BETWEEN DATE '2024-11-15' AND DATE '2025-02-14' GROUP BY 1),
ses AS (SELECT province, avg(CAST(duration_seconds AS DOUBLE)) AS avg_session_duration
        FROM web_session w LEFT JOIN home ON w.customer_id = home.customer_id
        WHERE w.customer_id IS NOT NULL AND duration_seconds IS NOT NULL AND CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?')
       THEN CAST(try_cast(replace(left(started_at, 19), 'T', ' ') AS TIMESTAMP) AS DATE) END BETWEEN DATE '2024-11-15' AND DATE '2025-02-14' GROUP BY 1),
places AS (SELECT province FROM sales UNION SELECT province FROM pay UNION SELECT province FROM shp
           UNION SELECT province FROM nps UNION SELECT province FROM ses)
SELECT m.province, net_sales, coalesce(active_customers, 0) AS active_customers, avg_ticket,
       coalesce(approved_payments, 0) AS approved_payments, shipping_cost, nps, avg_session_duration
FROM places m
LEFT JOIN sales ON m.province IS NOT DISTINCT FROM sales.province
LEFT JOIN pay ON m.province IS NOT DISTINCT FROM pay.province
LEFT JOIN shp ON m.province IS NOT DISTINCT FROM shp.province
LEFT JOIN nps ON m.province IS NOT DISTINCT FROM nps.province
LEFT JOIN ses ON m.province IS NOT DISTINCT FROM ses.province
