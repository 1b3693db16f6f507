SELECT nps_id, score, CASE WHEN score <= 6 THEN 'detractor' WHEN score >= 9 THEN 'promoter'
                           WHEN score IS NOT NULL THEN 'passive' END AS nps_class
FROM nps_response
