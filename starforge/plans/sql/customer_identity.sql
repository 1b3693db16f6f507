WITH RECURSIVE c AS (
  SELECT DISTINCT customer_id, 'e' || lower(trim(email)) AS v FROM shopper WHERE trim(email) <> ''
  UNION SELECT DISTINCT customer_id, 'p' || regexp_replace(phone, '[^0-9]', '', 'g') FROM shopper WHERE regexp_replace(phone, '[^0-9]', '', 'g') <> ''),
l AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM c a JOIN c b ON a.v = b.v),
r AS (SELECT DISTINCT customer_id AS id, customer_id AS reached FROM shopper
      UNION SELECT r.id, l.b FROM r JOIN l ON r.reached = l.a)
SELECT id AS customer_id, min(reached) AS person_id, count(*) AS n_ids FROM r GROUP BY 1
