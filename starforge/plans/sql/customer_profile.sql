WITH p AS (SELECT row_number() OVER (ORDER BY name NULLS LAST, province_id NULLS LAST) AS province_sk, province_id FROM province), a AS (SELECT a.address_id, p.province_sk FROM address a LEFT JOIN p ON a.province_id = p.province_id),
c AS (SELECT row_number() OVER (ORDER BY customer_id NULLS LAST, email NULLS LAST, first_name NULLS LAST,
        last_name NULLS LAST, phone NULLS LAST, status NULLS LAST, created_at NULLS LAST) AS customer_sk, * FROM shopper)
SELECT c.customer_sk, c.customer_id AS customer_id_src, c.customer_code,
       nullif(concat_ws(' ', nullif(trim(c.first_name), ''), nullif(trim(c.last_name), '')), '') AS full_name,
       c.address_id, a.province_sk
FROM c LEFT JOIN a ON c.address_id = a.address_id
