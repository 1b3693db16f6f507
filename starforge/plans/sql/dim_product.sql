SELECT row_number() OVER (ORDER BY p.sku NULLS LAST, p.product_id NULLS LAST) AS product_sk,
       p.product_id AS product_id_src, p.sku, p.name, p.category_id, c.name AS category_name,
       p.list_price, p.status, p.created_at
FROM product p LEFT JOIN product_category c ON p.category_id = c.category_id
