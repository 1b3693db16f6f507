WITH s AS (
  SELECT p.region, p.name AS province, s.cost, epoch_us(((CASE WHEN regexp_full_match(s.delivered_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(s.delivered_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) - (CASE WHEN regexp_matches(s.delivered_at, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(s.delivered_at, -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(s.delivered_at, -5, 2) AS INTEGER) * 60 + CAST(substr(s.delivered_at, -2, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE) - ((CASE WHEN regexp_full_match(s.shipped_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(s.shipped_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) - (CASE WHEN regexp_matches(s.shipped_at, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(s.shipped_at, -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(s.shipped_at, -5, 2) AS INTEGER) * 60 + CAST(substr(s.shipped_at, -2, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE)) / 86400e6 AS lead
  FROM shipment s LEFT JOIN sales_order o ON s.order_id = o.order_id
  LEFT JOIN address a ON o.shipping_address_id = a.address_id
  LEFT JOIN province p ON a.province_id = p.province_id)
SELECT 'province' AS level, region, province, count(*) AS n_shipments, avg(lead) AS avg_lead_time_days,
       CAST(sum(cost) AS DECIMAL(38,2)) AS total_cost FROM s GROUP BY region, province
UNION ALL
SELECT 'region', region, NULL, count(*), avg(lead), CAST(sum(cost) AS DECIMAL(38,2)) FROM s GROUP BY region
UNION ALL
SELECT 'total', NULL, NULL, count(*), avg(lead), CAST(sum(cost) AS DECIMAL(38,2)) FROM s
