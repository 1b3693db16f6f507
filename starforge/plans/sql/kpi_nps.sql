WITH s AS (SELECT count(score) AS n_responses, count(*) FILTER (WHERE score >= 9) AS promoters,
                  count(*) FILTER (WHERE score <= 6) AS detractors FROM nps_response)
SELECT n_responses, promoters, detractors, 100.0 * (promoters - detractors) / nullif(n_responses, 0) AS nps FROM s
