WITH c AS (SELECT row_number() OVER (ORDER BY customer_id NULLS LAST, email NULLS LAST, first_name NULLS LAST,
             last_name NULLS LAST, phone NULLS LAST, status NULLS LAST, created_at NULLS LAST) AS customer_sk, customer_id FROM shopper)
SELECT customer_id AS customer_id_src, max(customer_sk) AS customer_sk FROM c WHERE customer_id IS NOT NULL GROUP BY 1
