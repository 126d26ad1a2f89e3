-- uses: demand
SELECT sku, row_number() OVER series AS seq, date, year, quarter, month, historical_demand,
       lag(historical_demand) OVER series AS demand_lag1,
       avg(historical_demand) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS demand_roll3
FROM demand
WINDOW series AS (PARTITION BY sku ORDER BY date, historical_demand, date_key)
QUALIFY count(historical_demand) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
