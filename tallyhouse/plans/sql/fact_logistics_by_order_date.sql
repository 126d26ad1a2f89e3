-- uses: purchases
SELECT p.order_date, transport_mode, count(*) AS links, sum(shipment_cost) AS total_cost,
       sum(p.quantity)::BIGINT AS total_quantity
FROM stg_logistics
JOIN stg_purchase_orders o USING (purchase_order_id)
JOIN date_texts t ON t.text = o.order_date
JOIN purchases p ON p.order_date = t.day
WHERE transport_mode IS NOT NULL AND shipment_cost IS NOT NULL
GROUP BY ALL
