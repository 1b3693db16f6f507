SELECT row_number() OVER (ORDER BY sku NULLS LAST, product_id NULLS LAST) AS product_sk,
       product_id AS product_id_src, brand
FROM product
