-- uses: demand_features
SELECT sku, avg(historical_demand) AS avg_demand, stddev_samp(historical_demand) AS demand_std
FROM demand_features GROUP BY sku
