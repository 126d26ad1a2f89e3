-- uses: shipments, dim_transport_mode
SELECT row_number() OVER () AS logistics_fact_key, purchase_fact_key, transport_mode_key,
       shipment_cost, transit_delay_days, purchase_order_id
FROM shipments JOIN dim_transport_mode USING (transport_mode)
