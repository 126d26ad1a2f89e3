-- Every date of every fact feed row.
-- uses: date_texts
SELECT table_name, column_name, date_text, day
FROM (
    SELECT 'stg_production', 'production_date', production_date FROM stg_production
    UNION ALL SELECT 'stg_sales_forecast', 'forecast_date', forecast_date FROM stg_sales_forecast
    UNION ALL SELECT 'stg_purchase_orders', 'order_date', order_date FROM stg_purchase_orders
    UNION ALL SELECT 'stg_purchase_orders', 'promised_delivery_date', promised_delivery_date
              FROM stg_purchase_orders
    UNION ALL SELECT 'stg_purchase_orders', 'actual_delivery_date', actual_delivery_date
              FROM stg_purchase_orders
) cells (table_name, column_name, date_text)
LEFT JOIN date_texts ON text = date_text
