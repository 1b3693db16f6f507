WITH r AS (SELECT session_id, CAST(strftime((CASE WHEN regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(started_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END), '%Y%m%d') AS INTEGER) AS d, customer_id, duration_seconds FROM web_session),
s AS (SELECT session_id, min(d) AS date_sk, max(duration_seconds) AS duration FROM r GROUP BY 1),
u AS (SELECT s.date_sk, count(DISTINCT r.customer_id) AS n_users FROM s JOIN r ON s.session_id = r.session_id GROUP BY 1),
t AS (SELECT date_sk, count(*) AS n_sessions, CAST(sum(duration) AS BIGINT) AS total_duration_seconds FROM s GROUP BY 1)
SELECT t.date_sk, n_sessions, n_users, total_duration_seconds FROM t JOIN u ON t.date_sk IS NOT DISTINCT FROM u.date_sk
