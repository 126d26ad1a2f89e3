-- uses: demand
SELECT row_number() OVER () AS sales_forecast_key, product_key, date_key,
       historical_demand, forecasted_demand
FROM demand
