SELECT 'shipment' AS "table", 'carrier' AS "column", raw_value,
       first_value(raw_value) OVER (PARTITION BY upper(strip_accents(trim(regexp_replace(raw_value, '\s+', ' ', 'g')))) ORDER BY n_rows DESC, raw_value) AS canonical,
       n_rows
FROM (SELECT carrier AS raw_value, count(*) AS n_rows FROM shipment WHERE carrier IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'web_session' AS "table", 'source' AS "column", raw_value,
       first_value(raw_value) OVER (PARTITION BY upper(strip_accents(trim(regexp_replace(raw_value, '\s+', ' ', 'g')))) ORDER BY n_rows DESC, raw_value) AS canonical,
       n_rows
FROM (SELECT source AS raw_value, count(*) AS n_rows FROM web_session WHERE source IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'web_session' AS "table", 'device' AS "column", raw_value,
       first_value(raw_value) OVER (PARTITION BY upper(strip_accents(trim(regexp_replace(raw_value, '\s+', ' ', 'g')))) ORDER BY n_rows DESC, raw_value) AS canonical,
       n_rows
FROM (SELECT device AS raw_value, count(*) AS n_rows FROM web_session WHERE device IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'payment' AS "table", 'method' AS "column", raw_value,
       first_value(raw_value) OVER (PARTITION BY upper(strip_accents(trim(regexp_replace(raw_value, '\s+', ' ', 'g')))) ORDER BY n_rows DESC, raw_value) AS canonical,
       n_rows
FROM (SELECT method AS raw_value, count(*) AS n_rows FROM payment WHERE method IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'sales_order' AS "table", 'status' AS "column", raw_value,
       first_value(raw_value) OVER (PARTITION BY upper(strip_accents(trim(regexp_replace(raw_value, '\s+', ' ', 'g')))) ORDER BY n_rows DESC, raw_value) AS canonical,
       n_rows
FROM (SELECT status AS raw_value, count(*) AS n_rows FROM sales_order WHERE status IS NOT NULL GROUP BY 1)
UNION ALL
SELECT 'sales_order' AS "table", 'currency_code' AS "column", raw_value,
       first_value(raw_value) OVER (PARTITION BY upper(strip_accents(trim(regexp_replace(raw_value, '\s+', ' ', 'g')))) ORDER BY n_rows DESC, raw_value) AS canonical,
       n_rows
FROM (SELECT currency_code AS raw_value, count(*) AS n_rows FROM sales_order WHERE currency_code IS NOT NULL GROUP BY 1)
