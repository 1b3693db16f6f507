WITH p AS (SELECT row_number() OVER (ORDER BY name NULLS LAST, province_id NULLS LAST) AS province_sk, province_id FROM province), a AS (SELECT a.address_id, p.province_sk FROM address a LEFT JOIN p ON a.province_id = p.province_id),
cp AS (SELECT s.customer_id, min(a.province_sk) AS cps FROM shopper s JOIN a ON s.address_id = a.address_id GROUP BY 1)
SELECT o.order_id, coalesce(a.province_sk, cp.cps) AS province_sk,
       CASE WHEN a.province_sk IS NOT NULL THEN 'shipping' WHEN cp.cps IS NOT NULL THEN 'customer' END AS province_source
FROM sales_order o LEFT JOIN a ON o.shipping_address_id = a.address_id
LEFT JOIN cp ON o.customer_id = cp.customer_id
