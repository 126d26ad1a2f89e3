-- uses: dim_product, dim_supplier, calendar_texts
SELECT row_number() OVER () AS purchase_fact_key, product_key, supplier_key,
       ordered.date_key AS order_date_key, promised.date_key AS promised_date_key,
       actual.date_key AS actual_date_key,
       purchase_order_id, sku, supplier_id, supplier_name, rating, quantity,
       ordered.full_date AS order_date, promised.full_date AS promised_date,
       actual.full_date AS actual_date,
       ordered.year AS order_year, ordered.quarter AS order_quarter,
       ordered.month AS order_month, ordered.week AS order_week,
       (actual.full_date - ordered.full_date)::INT AS lead_time_days,
       (actual.full_date - promised.full_date)::INT AS delay_days,
       (actual.full_date > promised.full_date)::INT AS delay_flag
FROM stg_purchase_orders o
JOIN dim_product USING (sku)
JOIN dim_supplier USING (supplier_id)
JOIN calendar_texts ordered ON ordered.text = o.order_date
JOIN calendar_texts promised ON promised.text = o.promised_delivery_date
JOIN calendar_texts actual ON actual.text = o.actual_delivery_date
