-- uses: demand
SELECT sku, count(*) AS periods,
       CASE WHEN min(actual) < max(actual) THEN 1 - avg(error * error) / var_pop(actual) END AS r2,
       sqrt(avg(error * error)) AS rmse,
       100 * avg(abs(error) / greatest(abs(actual), pow(2, -52))) AS mape_pct,
       count(*) FILTER (actual = 0) AS zero_actuals
FROM (
    SELECT sku, historical_demand::DOUBLE AS actual, actual - forecasted_demand AS error FROM demand
)
WHERE error IS NOT NULL
GROUP BY sku
