-- uses: demand_ordered_split
SELECT product_key, horizon, ahead AS date, year(ahead)::INT AS year, month(ahead)::INT AS month,
       quarter(ahead)::INT AS quarter, historical_demand AS demand_lag1, demand_roll3
FROM (
    SELECT *, (date_trunc('month', date) + to_months(horizon))::DATE AS ahead
    FROM (
        SELECT *, unnest([1, 2, 3]) AS horizon FROM demand_ordered_split
        WHERE row_no IN (SELECT max(row_no) FROM demand_ordered_split GROUP BY product_key)
    )
)
