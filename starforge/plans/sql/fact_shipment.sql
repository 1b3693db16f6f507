WITH p AS (SELECT row_number() OVER (ORDER BY name NULLS LAST, province_id NULLS LAST) AS province_sk, province_id FROM province),
a AS (SELECT a.address_id, p.province_sk FROM address a LEFT JOIN p ON a.province_id = p.province_id)
SELECT s.shipment_id, s.order_id, CAST(strftime((CASE WHEN regexp_full_match(shipped_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(shipped_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END), '%Y%m%d') AS INTEGER) AS shipped_date_sk, CAST(strftime((CASE WHEN regexp_full_match(delivered_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(delivered_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END), '%Y%m%d') AS INTEGER) AS delivered_date_sk,
       s.carrier, s.status,
       epoch_us(((CASE WHEN regexp_full_match(delivered_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(delivered_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) - (CASE WHEN regexp_matches(delivered_at, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(delivered_at, -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(delivered_at, -5, 2) AS INTEGER) * 60 + CAST(substr(delivered_at, -2, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE) - ((CASE WHEN regexp_full_match(shipped_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(shipped_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) - (CASE WHEN regexp_matches(shipped_at, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(shipped_at, -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(shipped_at, -5, 2) AS INTEGER) * 60 + CAST(substr(shipped_at, -2, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE)) / 86400e6 AS lead_time_days,
       a.province_sk
FROM shipment s LEFT JOIN sales_order o ON s.order_id = o.order_id
LEFT JOIN a ON o.shipping_address_id = a.address_id
