WITH ch AS (SELECT row_number() OVER (ORDER BY code NULLS LAST, channel_id NULLS LAST) AS channel_sk, channel_id FROM sales_channel)
SELECT n.nps_id, CAST(strftime((CASE WHEN regexp_full_match(responded_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(responded_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END), '%Y%m%d') AS INTEGER) AS date_sk, ch.channel_sk, n.customer_id, n.score,
       CASE WHEN n.score <= 6 THEN 1 ELSE 0 END AS is_detractor,
       CASE WHEN n.score BETWEEN 7 AND 8 THEN 1 ELSE 0 END AS is_passive,
       CASE WHEN n.score >= 9 THEN 1 ELSE 0 END AS is_promoter, n.comment
FROM nps_response n LEFT JOIN ch ON n.channel_id = ch.channel_id
