SELECT sku, warehouse_id, supplier_id, count(*) AS cnt
FROM stg_inventory GROUP BY ALL HAVING cnt > 1
