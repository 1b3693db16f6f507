WITH p AS (SELECT row_number() OVER (ORDER BY name NULLS LAST, province_id NULLS LAST) AS province_sk, province_id FROM province)
SELECT a.address_id AS address_id_src, a.line1, a.line2, a.city, a.postal_code, a.country_code, a.province_id, p.province_sk
FROM address a LEFT JOIN p ON a.province_id = p.province_id
