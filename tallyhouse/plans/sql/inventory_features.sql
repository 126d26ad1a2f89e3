-- uses: stock, purchases, demand_stats
FROM (
    SELECT product_key, warehouse_key, supplier_key, current_stock, reorder_level, supplier_name,
           rating, avg_lead_time, avg_demand, demand_std, stockout_flag,
           current_stock / nullif(reorder_level, 0) AS stock_ratio,
           current_stock / nullif(avg_demand, 0) AS days_of_cover
    FROM stock
    JOIN (SELECT sku, avg(lead_time_days) AS avg_lead_time FROM purchases GROUP BY sku) USING (sku)
    JOIN demand_stats USING (sku)
)
WHERE COLUMNS(*) IS NOT NULL
