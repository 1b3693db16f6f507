SELECT row_number() OVER (ORDER BY name NULLS LAST, province_id NULLS LAST) AS province_sk,
       province_id AS province_id_src, name, code
FROM province
