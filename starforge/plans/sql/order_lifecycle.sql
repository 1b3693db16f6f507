WITH p AS (SELECT payment_id, any_value(order_id) AS order_id, coalesce(any_value(amount), 0) AS amount, min(((CASE WHEN regexp_full_match(paid_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(paid_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) - (CASE WHEN regexp_matches(paid_at, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(paid_at, -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(paid_at, -5, 2) AS INTEGER) * 60 + CAST(substr(paid_at, -2, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE)) AS paid_time
           FROM payment WHERE upper(trim(status)) IN ('APPROVED', 'APROBADO') GROUP BY 1),
c AS (SELECT order_id, paid_time, sum(amount) OVER (PARTITION BY order_id ORDER BY paid_time) AS paid FROM p WHERE paid_time IS NOT NULL),
d AS (SELECT c.order_id, min(c.paid_time) AS paid_at FROM c JOIN sales_order o ON c.order_id = o.order_id WHERE c.paid >= o.total_amount GROUP BY 1),
s AS (SELECT order_id, min(((CASE WHEN regexp_full_match(shipped_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(shipped_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) - (CASE WHEN regexp_matches(shipped_at, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(shipped_at, -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(shipped_at, -5, 2) AS INTEGER) * 60 + CAST(substr(shipped_at, -2, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE)) AS shipped_at,
             CASE WHEN count(((CASE WHEN regexp_full_match(delivered_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(delivered_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) - (CASE WHEN regexp_matches(delivered_at, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(delivered_at, -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(delivered_at, -5, 2) AS INTEGER) * 60 + CAST(substr(delivered_at, -2, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE)) = count(*) THEN max(((CASE WHEN regexp_full_match(delivered_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(delivered_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) - (CASE WHEN regexp_matches(delivered_at, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(delivered_at, -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(delivered_at, -5, 2) AS INTEGER) * 60 + CAST(substr(delivered_at, -2, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE)) END AS delivered_at FROM shipment GROUP BY 1),
o AS (SELECT order_id, ((CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(order_date, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) - (CASE WHEN regexp_matches(order_date, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(order_date, -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(order_date, -5, 2) AS INTEGER) * 60 + CAST(substr(order_date, -2, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE) AS ordered_at FROM sales_order)
SELECT o.order_id, ordered_at, paid_at, shipped_at, delivered_at, epoch_us(paid_at - ordered_at) / 3600e6 AS hours_to_pay,
       epoch_us(shipped_at - ordered_at) / 3600e6 AS hours_to_ship, epoch_us(delivered_at - shipped_at) / 3600e6 AS hours_to_deliver,
       CASE WHEN delivered_at IS NOT NULL THEN 'delivered' WHEN shipped_at IS NOT NULL THEN 'shipped' WHEN paid_at IS NOT NULL THEN 'paid' ELSE 'ordered' END AS stage
FROM o LEFT JOIN d ON o.order_id = d.order_id LEFT JOIN s ON o.order_id = s.order_id
