-- uses: dim_product, judged_lines
SELECT product_key, sku, false AS is_new FROM dim_product
UNION ALL
SELECT (SELECT count(*) FROM dim_product) + row_number() OVER (ORDER BY sku), sku, true
FROM (
    SELECT CASE feed WHEN 'inventory' THEN f[1] WHEN 'sales_forecast' THEN f[2]
                     WHEN 'production' THEN f[3] WHEN 'purchase_orders' THEN f[3] END AS sku
    FROM judged_lines WHERE loads
    EXCEPT SELECT sku FROM dim_product
)
WHERE sku IS NOT NULL
