WITH a AS (SELECT nps_id, ((CASE WHEN regexp_full_match(responded_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(responded_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) - (CASE WHEN regexp_matches(responded_at, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(responded_at, -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(responded_at, -5, 2) AS INTEGER) * 60 + CAST(substr(responded_at, -2, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE) AS responded_at, channel_id, customer_id, score FROM nps_response),
r AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY nps_id ORDER BY responded_at DESC NULLS LAST, score DESC NULLS LAST,
                                                 channel_id NULLS LAST, customer_id NULLS LAST) = 1),
d AS (SELECT o.customer_id, ((CASE WHEN regexp_full_match(s.delivered_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(s.delivered_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) - (CASE WHEN regexp_matches(s.delivered_at, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(s.delivered_at, -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(s.delivered_at, -5, 2) AS INTEGER) * 60 + CAST(substr(s.delivered_at, -2, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE) AS at, epoch_us(((CASE WHEN regexp_full_match(s.delivered_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(s.delivered_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) - (CASE WHEN regexp_matches(s.delivered_at, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(s.delivered_at, -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(s.delivered_at, -5, 2) AS INTEGER) * 60 + CAST(substr(s.delivered_at, -2, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE) - ((CASE WHEN regexp_full_match(s.shipped_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(s.shipped_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) - (CASE WHEN regexp_matches(s.shipped_at, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(s.shipped_at, -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(s.shipped_at, -5, 2) AS INTEGER) * 60 + CAST(substr(s.shipped_at, -2, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE)) / 86400e6 AS lead
      FROM shipment s JOIN sales_order o ON s.order_id = o.order_id),
m AS (SELECT r.nps_id, r.score, d.lead FROM r LEFT JOIN d ON r.customer_id = d.customer_id AND d.at <= r.responded_at AND d.lead IS NOT NULL
      WHERE r.score IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY r.nps_id ORDER BY d.at DESC NULLS LAST, d.lead DESC NULLS LAST) = 1)
SELECT CAST(floor(lead) AS INTEGER) AS delivery_days, count(*) AS n_responses,
       100.0 * (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) / count(*) AS nps
FROM m GROUP BY 1
