SELECT row_number() OVER (ORDER BY sku) AS product_key, sku
FROM (
    SELECT sku FROM stg_inventory
    UNION SELECT sku FROM stg_production
    UNION SELECT sku FROM stg_purchase_orders
    UNION SELECT sku FROM stg_sales_forecast
)
WHERE sku IS NOT NULL
