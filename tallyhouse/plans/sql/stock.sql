-- uses: dim_product, dim_warehouse, dim_supplier
SELECT *, (current_stock < reorder_level)::INT AS stockout_flag
FROM (SELECT DISTINCT * FROM stg_inventory WHERE COLUMNS(*) IS NOT NULL)
JOIN dim_product USING (sku)
JOIN dim_warehouse USING (warehouse_id)
JOIN dim_supplier USING (supplier_id)
