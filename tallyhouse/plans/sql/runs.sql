-- uses: dim_product, calendar_texts
SELECT product_key, date_key, production_id, sku, full_date AS production_date, output_quantity,
       downtime_hours, r.downtime_reason AS recorded_reason,
       CASE WHEN coalesce(r.downtime_reason, '') IN ('', 'None', 'NA', 'NULL') THEN 'Unknown'
            ELSE r.downtime_reason END AS downtime_reason
FROM stg_production r JOIN dim_product USING (sku) JOIN calendar_texts ON text = r.production_date
WHERE output_quantity IS NOT NULL
