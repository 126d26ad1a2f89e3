-- uses: purchases, stock
SELECT *, CASE stockout_risk WHEN 1 THEN 'At Risk' ELSE 'Safe' END AS risk_label
FROM (SELECT sku, avg(lead_time_days) AS avg_lead_time FROM purchases GROUP BY sku)
JOIN (SELECT sku, max(stockout_flag) AS stockout_risk FROM stock GROUP BY sku) USING (sku)
