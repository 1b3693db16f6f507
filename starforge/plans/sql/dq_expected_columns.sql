WITH declared(t, c) AS (VALUES
       ('sales_channel', 'channel_id'),
       ('sales_channel', 'code'),
       ('sales_channel', 'name'),
       ('province', 'province_id'),
       ('province', 'name'),
       ('province', 'code'),
       ('province', 'region'),
       ('product_category', 'category_id'),
       ('product_category', 'name'),
       ('product_category', 'parent_id'),
       ('product', 'product_id'),
       ('product', 'sku'),
       ('product', 'name'),
       ('product', 'category_id'),
       ('product', 'list_price'),
       ('product', 'status'),
       ('product', 'created_at'),
       ('product', 'brand'),
       ('shopper', 'customer_id'),
       ('shopper', 'customer_code'),
       ('shopper', 'email'),
       ('shopper', 'first_name'),
       ('shopper', 'last_name'),
       ('shopper', 'phone'),
       ('shopper', 'status'),
       ('shopper', 'created_at'),
       ('shopper', 'address_id'),
       ('address', 'address_id'),
       ('address', 'line1'),
       ('address', 'line2'),
       ('address', 'city'),
       ('address', 'postal_code'),
       ('address', 'country_code'),
       ('address', 'province_id'),
       ('sales_order', 'order_id'),
       ('sales_order', 'order_date'),
       ('sales_order', 'channel_id'),
       ('sales_order', 'customer_id'),
       ('sales_order', 'store_id'),
       ('sales_order', 'shipping_address_id'),
       ('sales_order', 'subtotal'),
       ('sales_order', 'tax_amount'),
       ('sales_order', 'shipping_fee'),
       ('sales_order', 'total_amount'),
       ('sales_order', 'status'),
       ('sales_order', 'currency_code'),
       ('sales_order_item', 'order_item_id'),
       ('sales_order_item', 'order_id'),
       ('sales_order_item', 'product_id'),
       ('sales_order_item', 'quantity'),
       ('sales_order_item', 'unit_price'),
       ('sales_order_item', 'discount_amount'),
       ('payment', 'payment_id'),
       ('payment', 'order_id'),
       ('payment', 'paid_at'),
       ('payment', 'method'),
       ('payment', 'status'),
       ('payment', 'amount'),
       ('shipment', 'shipment_id'),
       ('shipment', 'order_id'),
       ('shipment', 'shipped_at'),
       ('shipment', 'delivered_at'),
       ('shipment', 'carrier'),
       ('shipment', 'status'),
       ('shipment', 'cost'),
       ('web_session', 'session_id'),
       ('web_session', 'started_at'),
       ('web_session', 'customer_id'),
       ('web_session', 'source'),
       ('web_session', 'device'),
       ('web_session', 'duration_seconds'),
       ('nps_response', 'nps_id'),
       ('nps_response', 'responded_at'),
       ('nps_response', 'channel_id'),
       ('nps_response', 'customer_id'),
       ('nps_response', 'score'),
       ('nps_response', 'comment')),
present AS (SELECT table_name AS t, column_name AS c FROM information_schema.columns
            WHERE table_name IN (SELECT DISTINCT t FROM declared))
SELECT t AS "table", c AS "column", 'missing' AS problem FROM declared
WHERE (t, c) NOT IN (SELECT t, c FROM present)
UNION ALL
SELECT t, c, 'unexpected' FROM present
WHERE (t, c) NOT IN (SELECT t, c FROM declared) AND NOT (t = 'sales_order_item' AND c = 'line_total')
