WITH a AS (
  SELECT nps_id, ((CASE WHEN regexp_full_match(responded_at, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?') THEN try_cast(replace(regexp_replace(responded_at, '(Z|[+-]\d{2}:\d{2})$', ''), 'T', ' ') AS TIMESTAMP) END) - (CASE WHEN regexp_matches(responded_at, '[+-]\d{2}:\d{2}$') THEN (CASE WHEN substr(responded_at, -6, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(responded_at, -5, 2) AS INTEGER) * 60 + CAST(substr(responded_at, -2, 2) AS INTEGER)) ELSE 0 END) * INTERVAL 1 MINUTE) AS responded_at, channel_id, customer_id, score FROM nps_response)
SELECT nps_id, responded_at, channel_id, customer_id, score FROM a
QUALIFY row_number() OVER (PARTITION BY nps_id ORDER BY responded_at DESC NULLS LAST, score DESC NULLS LAST,
                           channel_id ASC NULLS LAST, customer_id ASC NULLS LAST) = 1
