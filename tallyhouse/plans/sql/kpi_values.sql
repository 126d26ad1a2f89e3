-- Every KPI for each product and, in the row with a null sku, for all products together.
-- uses: purchases, shipments, runs, stock, demand
SELECT sku, max(COLUMNS(* EXCLUDE (sku)))
FROM (
    SELECT sku,
           sum(historical_demand) / nullif(trunc(avg(current_stock)), 0) AS inventory_turnover
    FROM demand JOIN stock USING (sku) GROUP BY ROLLUP (sku)
    UNION ALL BY NAME
    SELECT sku, 100 * avg(coalesce(current_stock >= quantity, false)::INT) AS order_fill_rate_pct
    FROM purchases JOIN stock USING (sku) GROUP BY ROLLUP (sku)
    UNION ALL BY NAME
    SELECT sku, 100 * avg(1 - delay_flag) AS on_time_delivery_pct
    FROM purchases GROUP BY ROLLUP (sku)
    UNION ALL BY NAME
    SELECT sku, 100 * sum(shipment_cost)::DOUBLE / nullif(sum(quantity), 0) AS logistics_cost_pct
    FROM shipments GROUP BY ROLLUP (sku)
    UNION ALL BY NAME
    SELECT sku, sum(downtime_hours)::DOUBLE / nullif(sum(output_quantity), 0) AS downtime_ratio
    FROM runs GROUP BY ROLLUP (sku)
    UNION ALL BY NAME
    SELECT sku, trunc(avg(lead_time_days))::BIGINT AS avg_lead_time,
           stddev_samp(lead_time_days) AS lead_time_variability
    FROM purchases GROUP BY ROLLUP (sku)
)
GROUP BY sku
