WITH ch AS (SELECT row_number() OVER (ORDER BY code NULLS LAST, channel_id NULLS LAST) AS channel_sk, code FROM sales_channel)
SELECT session_id, source, (SELECT min(channel_sk) FROM ch WHERE upper(code) = 'ONLINE') AS channel_sk FROM web_session
