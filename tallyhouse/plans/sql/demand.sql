-- uses: dim_product, calendar_texts
SELECT product_key, date_key, sku, full_date AS date, year, quarter, month,
       historical_demand, forecasted_demand
FROM stg_sales_forecast JOIN dim_product USING (sku) JOIN calendar_texts ON text = forecast_date
