SELECT row_number() OVER (ORDER BY code NULLS LAST, channel_id NULLS LAST) AS channel_sk,
       channel_id AS channel_id_src, code, name
FROM sales_channel
