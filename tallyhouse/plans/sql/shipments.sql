-- uses: purchases
SELECT purchase_fact_key, purchase_order_id, transport_mode, shipment_cost, transit_delay_days,
       sku, quantity, delay_days AS delivery_delay_days, order_date
FROM stg_logistics JOIN purchases USING (purchase_order_id)
WHERE transport_mode IS NOT NULL AND shipment_cost IS NOT NULL
