-- uses: shipments
SELECT * EXCLUDE (purchase_fact_key, order_date) FROM shipments
