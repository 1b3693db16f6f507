WITH ch AS (SELECT row_number() OVER (ORDER BY code NULLS LAST, channel_id NULLS LAST) AS channel_sk, code FROM sales_channel)
SELECT session_id, CAST(strftime((CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(started_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END), '%Y%m%d') AS INTEGER) AS date_sk, customer_id, source, device,
       (SELECT min(channel_sk) FROM ch WHERE upper(code) = 'ONLINE') AS channel_sk
FROM web_session
