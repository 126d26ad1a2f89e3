-- uses: purchases
SELECT purchase_fact_key, product_key, supplier_key, order_date_key, promised_date_key,
       actual_date_key, quantity, purchase_order_id
FROM purchases
