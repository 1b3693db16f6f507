SELECT count(*) AS n_sessions, avg(CAST(duration_seconds AS DOUBLE)) AS avg_duration_seconds
FROM web_session WHERE customer_id IS NOT NULL AND duration_seconds IS NOT NULL
