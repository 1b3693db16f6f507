SELECT nps_id, score, CASE WHEN score BETWEEN 0 AND 10 THEN CAST(round(CAST(10 * (score - 0) AS DECIMAL(20,6)) / 10, 0) AS INTEGER) END AS score_10
FROM nps_response
