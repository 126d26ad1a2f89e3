SELECT row_number() OVER (ORDER BY warehouse_id) AS warehouse_key, warehouse_id
FROM (SELECT DISTINCT warehouse_id FROM stg_inventory WHERE warehouse_id IS NOT NULL)
