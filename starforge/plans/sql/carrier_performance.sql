WITH m AS (
  SELECT raw_value, first_value(raw_value) OVER (PARTITION BY upper(strip_accents(trim(regexp_replace(raw_value, '\s+', ' ', 'g')))) ORDER BY n_rows DESC, raw_value) AS canonical
  FROM (SELECT carrier AS raw_value, count(*) AS n_rows FROM shipment WHERE carrier IS NOT NULL GROUP BY 1)),
s AS (SELECT m.canonical AS carrier, (CASE WHEN regexp_full_match(s.delivered_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(s.delivered_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) AS d,
             epoch_us(((CASE WHEN regexp_full_match(s.delivered_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(s.delivered_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) - (CASE WHEN regexp_matches(s.delivered_at, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(s.delivered_at, -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(s.delivered_at, -5, 2) AS INTEGER) * 60 + CAST(substr(s.delivered_at, -2, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE) - ((CASE WHEN regexp_full_match(s.shipped_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(s.shipped_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) - (CASE WHEN regexp_matches(s.shipped_at, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(s.shipped_at, -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(s.shipped_at, -5, 2) AS INTEGER) * 60 + CAST(substr(s.shipped_at, -2, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE)) / 86400e6 AS lead
      FROM shipment s LEFT JOIN m ON s.carrier = m.raw_value)
SELECT carrier, count(*) AS n_shipments, count(d) AS n_delivered, avg(lead) AS avg_lead_time_days,
       count(*) FILTER (WHERE lead < 0) AS n_negative
FROM s GROUP BY 1
