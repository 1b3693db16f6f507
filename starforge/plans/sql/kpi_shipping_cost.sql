SELECT count(*) AS n_shipments, CAST(sum(cost) AS DECIMAL(38,2)) AS shipping_cost FROM shipment
