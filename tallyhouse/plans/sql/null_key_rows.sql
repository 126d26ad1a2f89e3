SELECT 'stg_inventory' AS table_name, * FROM stg_inventory
WHERE sku || warehouse_id || supplier_id IS NULL
UNION ALL BY NAME
SELECT 'stg_production' AS table_name, * FROM stg_production WHERE sku || production_date IS NULL
