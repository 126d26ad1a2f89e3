-- uses: shipments
SELECT transport_mode, date_trunc('month', order_date)::DATE AS order_month, count(*) AS shipments,
       sum(shipment_cost)::DECIMAL(20, 2) AS total_cost, avg(shipment_cost) AS avg_cost
FROM shipments GROUP BY ALL
