-- uses: demand_features
SELECT row_number() OVER rows AS row_no, product_key, date, year, quarter, month,
       demand_lag1, demand_roll3, historical_demand,
       CASE WHEN row_number() OVER rows <= 4 * count(*) OVER () // 5 THEN 'train' ELSE 'test' END
           AS split
FROM demand_features JOIN dim_product USING (sku)
WHERE COLUMNS(['historical_demand', 'year', 'quarter', 'month']) IS NOT NULL
WINDOW rows AS (ORDER BY product_key, seq)
