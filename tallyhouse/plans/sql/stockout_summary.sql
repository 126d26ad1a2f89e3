-- uses: stock
SELECT grain, total, at_risk, total - at_risk AS safe,
       100 * at_risk / nullif(total, 0) AS stockout_pct
FROM (
    SELECT 'stock_row', count(*), count(*) FILTER (stockout_flag = 1) FROM stock
    UNION ALL
    SELECT 'product', count(DISTINCT sku), count(DISTINCT sku) FILTER (stockout_flag = 1) FROM stock
) counted (grain, total, at_risk)
