WITH n AS (
  SELECT c.code AS channel_code,
         CASE WHEN score <= 6 THEN 'detractor' WHEN score >= 9 THEN 'promoter' ELSE 'passive' END AS nps_class,
         count(*) AS n_responses
  FROM nps_response r LEFT JOIN sales_channel c ON r.channel_id = c.channel_id
  WHERE score IS NOT NULL GROUP BY 1, 2)
SELECT channel_code, nps_class, n_responses,
       CAST(n_responses AS DOUBLE) / sum(n_responses) OVER (PARTITION BY channel_code) AS share FROM n
