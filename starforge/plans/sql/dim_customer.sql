SELECT row_number() OVER (ORDER BY customer_id NULLS LAST, email NULLS LAST, first_name NULLS LAST,
         last_name NULLS LAST, phone NULLS LAST, status NULLS LAST, created_at NULLS LAST) AS customer_sk,
       customer_id AS customer_id_src, email, first_name, last_name, phone, status,
       ((CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(created_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) - (CASE WHEN regexp_matches(created_at, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(created_at, -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(created_at, -5, 2) AS INTEGER) * 60 + CAST(substr(created_at, -2, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE) AS created_at
FROM shopper
